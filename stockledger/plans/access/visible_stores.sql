-- uses: user_entitlements, store_master
SELECT user_id, store_code, store_name
FROM user_entitlements
JOIN store_master ON coalesce(list_contains(allowed_stores, store_code), true)
