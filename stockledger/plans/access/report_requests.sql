-- Each report request of a known caller, with that caller's entitlements.
-- uses: user_entitlements
SELECT DISTINCT request_id, caller_id, as_of_date, store_codes, categories, sub_categories,
       allowed_stores, allowed_categories
FROM app_request JOIN user_entitlements ON caller_id = user_entitlements.user_id
WHERE request_kind = 'report'
