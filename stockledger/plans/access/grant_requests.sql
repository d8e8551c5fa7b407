-- Each request to set grants, once.
SELECT DISTINCT request_id, requested_at, request_kind, caller_id, user_id,
       coalesce(if(request_kind = 'set_stores', store_codes, categories), []) AS items
FROM app_request
WHERE request_kind IN ('set_stores', 'set_categories')
