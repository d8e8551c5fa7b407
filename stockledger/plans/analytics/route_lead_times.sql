-- uses: transfers_to_date
WITH transfers AS (
    SELECT delivery_from, delivery_to,
           min(txn_date) FILTER (NOT is_dispatch) - min(txn_date) FILTER (is_dispatch) AS days
    FROM transfers_to_date
    GROUP BY challan_no, delivery_from, delivery_to
    HAVING bool_or(is_dispatch)
),
routes AS (
    SELECT delivery_from, delivery_to, count(*) AS transfer_count,
           count(*) FILTER (days >= 0) AS timed_count, avg(days) FILTER (days >= 0) AS mean_days,
           list(days ORDER BY days) FILTER (days >= 0) AS timed
    FROM transfers
    GROUP BY ALL
)
SELECT * EXCLUDE (timed), timed[(timed_count + 1) // 2] AS median_days,
       timed[(timed_count * 9 + 9) // 10] AS p90_days
FROM routes
