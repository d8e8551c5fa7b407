-- Every table's state after each run.
-- uses: feed_names, refresh_outcomes, published_lines
WITH master_rows AS (
    SELECT 'store' AS table_name, store_code AS code, entered_at, removed_at FROM erp_store
    UNION ALL SELECT 'product_file', barcode, entered_at, removed_at FROM erp_product_file
    UNION ALL SELECT 'product_stock', sal_barcode, entered_at, removed_at FROM erp_product_stock
),
totals AS (
    SELECT schedule, run_no, table_name, count(*) AS row_count, sum(qty) AS qty
    FROM published_lines
    GROUP BY ALL
    UNION ALL
    SELECT schedule, run_no, table_name, count(DISTINCT code), NULL
    FROM refresh_outcomes
    JOIN master_rows ON entered_at <= synced_at AND coalesce(removed_at > synced_at, true)
    GROUP BY schedule, run_no, table_name
)
SELECT schedule, run_no, run_at::DATE AS run_date, table_name, succeeded,
       if(bookmark IS NULL, NULL, cutoff) AS cutoff,
       coalesce(row_count, 0) AS rows_published,
       if(bookmark IS NULL, NULL, coalesce(qty, 0))::DECIMAL(19, 4) AS qty_total,
       if(bookmark IS NULL, NULL, synced_at::DATE) AS last_synced_date
FROM (FROM refresh_outcomes, feed_names) LEFT JOIN totals USING (schedule, run_no, table_name)
