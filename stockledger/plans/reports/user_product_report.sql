-- uses: reader_grants = area_manager_grants, product_report
SELECT * FROM product_report
