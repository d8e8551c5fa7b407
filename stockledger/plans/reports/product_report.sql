-- uses: valued_lots, product_stock_age, reader_grants, report_settings
WITH seen_stores AS (
    SELECT store_master.*
    FROM store_master
    JOIN reader_grants ON coalesce(list_contains(allowed_stores, store_code), true)
),
totals AS (
    SELECT store_name, barcode, user_barcode, category, sub_category, item_name,
           sum(COLUMNS('_qty$'))::DECIMAL(19, 4), sum(COLUMNS('_value$'))
    FROM valued_lots
    SEMI JOIN seen_stores USING (store_code)
    JOIN reader_grants ON allowed_categories IS NULL OR list_contains(allowed_categories, category)
    GROUP BY ALL
)
SELECT (SELECT as_of FROM report_settings) AS report_date, totals.*, stock_age_days
FROM totals
JOIN seen_stores USING (store_name)
LEFT JOIN product_stock_age USING (store_code, barcode)
