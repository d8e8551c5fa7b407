-- One row for each user and distinct store or category on their lists.
SELECT DISTINCT * FROM (
    SELECT user_id, 'store' AS grant_kind, unnest(store_codes) AS granted FROM app_user
    UNION ALL
    SELECT user_id, 'category', unnest(categories) FROM app_user
)
WHERE granted IS NOT NULL
