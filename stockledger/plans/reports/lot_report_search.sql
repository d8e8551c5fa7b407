-- uses: lot_report
SELECT * FROM lot_report
WHERE len([code FOR code IN [barcode, sal_barcode, user_barcode] IF code ILIKE '%3_b%']) > 0
