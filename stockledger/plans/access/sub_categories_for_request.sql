-- uses: report_requests, loaded_products
SELECT request_id, sub_category,
       rank() OVER (PARTITION BY request_id ORDER BY sub_category) AS list_position
FROM report_requests
JOIN loaded_products
  ON (categories IS NULL OR list_contains(categories, category))
 AND (allowed_categories IS NULL OR list_contains(allowed_categories, category))
WHERE sub_category IS NOT NULL
GROUP BY request_id, sub_category
