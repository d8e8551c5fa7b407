-- uses: master_time
SELECT barcode, max(user_barcode) AS user_barcode, max(category_name) AS category,
       max(sub_category_name) AS sub_category, max(item_name) AS item_name
FROM erp_product_file
JOIN master_time ON entered_at <= read_at AND coalesce(removed_at > read_at, true)
WHERE barcode IS NOT NULL
GROUP BY barcode
