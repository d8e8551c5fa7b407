-- uses: source_lines, feed_names
WITH changes AS (
    SELECT table_name, entered_at::DATE - txn_date AS lag_days FROM source_lines
    UNION ALL
    SELECT table_name, removed_at::DATE - txn_date FROM source_lines WHERE removed_at IS NOT NULL
),
settings AS (
    SELECT table_name, unnest([1, 7, 30, 90, 365])::BIGINT AS overlap_days
    FROM feed_names WHERE bookmark IS NOT NULL
)
SELECT table_name, overlap_days, count(lag_days) AS change_count,
       count(*) FILTER (lag_days > overlap_days) AS missed_count, max(lag_days) AS max_lag_days
FROM settings LEFT JOIN changes USING (table_name)
GROUP BY ALL
