-- uses: closing_balances, stock_cycles
WITH stocked_days AS (
    SELECT DISTINCT store_code, barcode, txn_date,
           txn_date - dense_rank() OVER (PARTITION BY store_code, barcode ORDER BY txn_date)::INT
               AS run
    FROM closing_balances
    WHERE closing > 0 OR day_before > 0
),
runs AS (
    SELECT store_code, barcode,
           rank() OVER (PARTITION BY store_code, barcode ORDER BY run) AS island_id,
           min(txn_date) AS island_start, max(txn_date) AS island_end
    FROM stocked_days
    GROUP BY store_code, barcode, run
)
SELECT runs.*, count(*) AS cycle_count
FROM runs JOIN stock_cycles USING (store_code, barcode)
WHERE cycle_start BETWEEN island_start AND island_end
GROUP BY ALL
