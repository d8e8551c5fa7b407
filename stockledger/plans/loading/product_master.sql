-- uses: loaded_products
WITH earlier AS (
    SELECT barcode,
           [max(user_barcode), max(category_name), max(sub_category_name), max(item_name)] AS was
    FROM erp_product_file
    WHERE entered_at <= TIMESTAMP '2025-05-31 23:00:00'
      AND coalesce(removed_at > TIMESTAMP '2025-05-31 23:00:00', true)
    GROUP BY barcode
)
SELECT loaded_products.*,
       CASE WHEN was IS NULL THEN 'new'
            WHEN was IS DISTINCT FROM [user_barcode, category, sub_category, item_name]
                THEN 'changed'
            ELSE 'same' END AS change_kind
FROM loaded_products LEFT JOIN earlier USING (barcode)
