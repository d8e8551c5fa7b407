-- uses: stored_grants, loaded_products
SELECT user_id, is_admin,
       list(granted ORDER BY granted) FILTER (grant_kind = 'store') AS allowed_stores,
       list(granted ORDER BY granted)
           FILTER (grant_kind = 'category' AND granted IN (SELECT category FROM loaded_products))
           AS allowed_categories
FROM app_user LEFT JOIN stored_grants USING (user_id)
GROUP BY user_id, is_admin
