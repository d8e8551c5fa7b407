-- The deletions are applied one by one, carrying the list of users who are gone.
-- uses: unknown_grants, store_master, loaded_products
WITH RECURSIVE log AS (
    SELECT *, if(request_kind = 'report', caller_id, user_id) AS subject_id,
           row_number() OVER in_order AS place,
           count(*) FILTER (request_kind = 'delete_user') OVER in_order AS step
    FROM (SELECT DISTINCT * FROM app_request)
    WHERE request_kind IN ('report', 'delete_user', 'set_stores', 'set_categories')
    WINDOW in_order AS (ORDER BY requested_at, request_id)
),
departures AS (
    SELECT 0::BIGINT AS step, []::VARCHAR[] AS gone
    UNION ALL
    SELECT log.step,
           if(is_admin AND NOT list_contains(gone, caller_id), list_append(gone, subject_id), gone)
    FROM departures
    JOIN log ON request_kind = 'delete_user' AND log.step = departures.step + 1
    LEFT JOIN app_user caller ON caller.user_id = caller_id
),
judged AS (
    SELECT log.*, subject.store_codes AS first_stores, subject.categories AS first_categories,
           subject.user_id IS NOT NULL AND NOT list_contains(after.gone, subject_id) AS remains,
           CASE WHEN caller.user_id IS NULL OR list_contains(before.gone, caller_id)
                     OR (request_kind <> 'report' AND NOT caller.is_admin) THEN 'not_authorized'
                WHEN request_id IN (SELECT request_id FROM unknown_grants) THEN 'unknown_item'
                WHEN NOT remains AND len(CASE request_kind WHEN 'set_stores' THEN log.store_codes
                     WHEN 'set_categories' THEN log.categories END) > 0 THEN 'unknown_user'
                ELSE 'accepted' END AS outcome
    FROM log
    JOIN departures after ON after.step = log.step
    JOIN departures before ON before.step = log.step - (request_kind = 'delete_user')::INT
    LEFT JOIN app_user caller ON caller.user_id = caller_id
    LEFT JOIN app_user subject ON subject.user_id = subject_id
),
granted AS (
    SELECT request_id, request_kind, subject_id, outcome, remains,
           coalesce(last_value(if(outcome = 'accepted' AND request_kind = 'set_stores',
               coalesce(store_codes, []), NULL) IGNORE NULLS) OVER own, first_stores) AS stores,
           coalesce(last_value(if(outcome = 'accepted' AND request_kind = 'set_categories',
               coalesce(categories, []), NULL) IGNORE NULLS) OVER own, first_categories) AS wanted
    FROM judged
    WINDOW own AS (PARTITION BY subject_id ORDER BY place)
),
seen AS (
    SELECT *, [c FOR c IN codes IF list_count(stores) = 0 OR list_contains(stores, c)] AS own_codes,
           [s FOR s IN shelves IF list_contains(wanted, s.category)] AS granted_shelves,
           if(len(granted_shelves) > 0, granted_shelves, shelves) AS own_shelves
    FROM granted,
         (SELECT coalesce(list(store_code), []) AS codes FROM store_master),
         (SELECT coalesce(list(DISTINCT struct_pack(category, sub_category)), []) AS shelves
          FROM loaded_products)
)
SELECT request_id, request_kind, subject_id, outcome,
       if(remains, list_sort(own_codes), NULL) AS store_codes,
       if(remains, list_sort(list_distinct([s.category FOR s IN own_shelves])), NULL) AS categories,
       if(remains, list_sort(list_distinct([s.sub_category FOR s IN own_shelves])), NULL)
           AS sub_categories
FROM seen
