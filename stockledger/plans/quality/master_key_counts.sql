-- How often each non-null key occurs among the current source rows.
SELECT table_name, key_value, count(*) AS row_count
FROM (
    SELECT 'store' AS table_name, store_code AS key_value, removed_at FROM erp_store
    UNION ALL SELECT 'product_file', barcode, removed_at FROM erp_product_file
    UNION ALL SELECT 'product_stock', sal_barcode, removed_at FROM erp_product_stock
)
WHERE removed_at IS NULL AND key_value IS NOT NULL
GROUP BY ALL
