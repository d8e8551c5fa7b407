-- uses: user_entitlements, loaded_products
SELECT user_id, sub_category,
       rank() OVER (PARTITION BY user_id ORDER BY sub_category) AS list_position
FROM user_entitlements
JOIN loaded_products ON allowed_categories IS NULL OR list_contains(allowed_categories, category)
WHERE sub_category IS NOT NULL
GROUP BY user_id, sub_category
