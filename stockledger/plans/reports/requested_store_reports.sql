-- uses: shown_positions = requested_positions, valued_lots, report_requests
SELECT request_id, store_name, sum(COLUMNS('_qty$'))::DECIMAL(19, 4), sum(COLUMNS('_value$'))
FROM valued_lots JOIN report_requests USING (request_id)
WHERE (allowed_stores IS NULL OR list_contains(allowed_stores, store_code))
  AND (allowed_categories IS NULL OR list_contains(allowed_categories, category))
  AND (categories IS NULL OR list_contains(categories, category))
  AND (sub_categories IS NULL OR list_contains(sub_categories, sub_category))
GROUP BY request_id, store_name
