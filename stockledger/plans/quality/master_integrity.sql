-- uses: master_key_counts
WITH checks AS (
    SELECT table_name, check_order::BIGINT AS check_order,
           count(*) FILTER (row_count > 1) AS duplicate_keys,
           coalesce(sum(row_count - 1), 0)::BIGINT AS surplus_rows
    FROM (VALUES ('store', 1), ('product_file', 2), ('product_stock', 3)) m(table_name, check_order)
    LEFT JOIN master_key_counts USING (table_name)
    GROUP BY ALL
)
SELECT *, check_order IS NOT DISTINCT FROM
          (SELECT min(check_order) FROM checks WHERE duplicate_keys > 0) AS first_failure
FROM checks
