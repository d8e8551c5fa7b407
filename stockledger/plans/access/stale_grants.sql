-- uses: stored_grants, store_master, loaded_products
SELECT user_id, grant_kind, list(granted ORDER BY granted) FILTER (stale) AS stale_items,
       CASE WHEN NOT bool_and(stale) THEN 'none'
            WHEN grant_kind = 'store' THEN 'sees_no_store'
            ELSE 'sees_all_categories' END AS effect
FROM (
    SELECT *, if(grant_kind = 'store', granted IN (SELECT store_code FROM store_master),
                 granted IN (SELECT category FROM loaded_products)) IS NOT TRUE AS stale
    FROM stored_grants
)
GROUP BY user_id, grant_kind
HAVING bool_or(stale)
