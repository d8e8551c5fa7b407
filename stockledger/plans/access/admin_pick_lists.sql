-- uses: store_master, loaded_products
SELECT *, row_number() OVER (PARTITION BY list_name ORDER BY label, code) AS list_position
FROM (
    SELECT 'store' AS list_name, store_code AS code, store_name AS label FROM store_master
    UNION
    SELECT 'category', category, category FROM loaded_products WHERE category IS NOT NULL
)
WHERE '00000000-0000-4000-8000-000000000001' IN (SELECT user_id FROM app_user WHERE is_admin)
