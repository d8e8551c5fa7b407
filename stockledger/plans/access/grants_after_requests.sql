-- Each user's lists once the last accepted request of each kind is applied.
-- uses: grant_requests, grant_request_outcomes
WITH winners AS (
    SELECT grant_requests.*
    FROM grant_requests JOIN grant_request_outcomes USING (request_id, request_kind, user_id)
    WHERE outcome = 'accepted'
    QUALIFY rank() OVER (PARTITION BY user_id, request_kind
                         ORDER BY requested_at DESC, request_id DESC) = 1
)
SELECT user_id,
       list_sort(list_distinct(coalesce(for_stores.items, store_codes))) AS store_codes,
       list_sort(list_distinct(coalesce(for_categories.items, categories))) AS categories,
       for_stores.request_id AS stores_request_id,
       for_categories.request_id AS categories_request_id
FROM app_user
LEFT JOIN (FROM winners WHERE request_kind = 'set_stores') for_stores USING (user_id)
LEFT JOIN (FROM winners WHERE request_kind = 'set_categories') for_categories USING (user_id)
