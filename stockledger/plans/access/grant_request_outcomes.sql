-- uses: grant_requests, unknown_grants
SELECT request_id, request_kind, asked.user_id, coalesce(unknown_count, 0) AS bad_items,
       CASE WHEN caller.is_admin IS NOT TRUE THEN 'not_authorized'
            WHEN bad_items > 0 THEN 'unknown_item'
            WHEN len(items) > 0 AND holder.user_id IS NULL THEN 'unknown_user'
            ELSE 'accepted' END AS outcome
FROM grant_requests asked
LEFT JOIN (SELECT request_id, count(*) AS unknown_count FROM unknown_grants GROUP BY ALL)
    USING (request_id)
LEFT JOIN app_user caller ON caller.user_id = asked.caller_id
LEFT JOIN app_user holder ON holder.user_id = asked.user_id
