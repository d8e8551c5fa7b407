-- uses: master_key_counts
SELECT * FROM master_key_counts WHERE row_count > 1 AND table_name <> 'product_stock'
