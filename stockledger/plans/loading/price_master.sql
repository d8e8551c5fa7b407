-- uses: master_time
SELECT max(barcode) AS barcode, sal_barcode, max(sal_cpu) AS cpu, max(sal_price) AS mrp
FROM erp_product_stock
JOIN master_time ON entered_at <= read_at AND coalesce(removed_at > read_at, true)
WHERE sal_barcode IS NOT NULL
GROUP BY sal_barcode
HAVING count(barcode) > 0
