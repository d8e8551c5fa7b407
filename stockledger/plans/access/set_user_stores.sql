-- uses: grants_after_requests
SELECT user_id, unnest(store_codes) AS store_code FROM grants_after_requests
