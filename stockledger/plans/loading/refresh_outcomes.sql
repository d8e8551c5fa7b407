-- Each run's cutoff and outcome, and the time of the latest success once it is over.
-- uses: refresh_runs, source_lines
WITH RECURSIVE times AS (SELECT DISTINCT run_at FROM refresh_runs),
master_faults AS (
    SELECT run_at
    FROM erp_store JOIN times ON entered_at <= run_at AND coalesce(removed_at > run_at, true)
    GROUP BY run_at, store_code
    HAVING store_code IS NULL OR count(*) > 1 OR count(store_name) = 0
    UNION
    SELECT run_at
    FROM erp_product_file JOIN times ON entered_at <= run_at AND coalesce(removed_at > run_at, true)
    GROUP BY run_at, barcode
    HAVING barcode IS NULL OR count(*) > 1
    UNION
    SELECT run_at
    FROM erp_product_stock
    JOIN times ON entered_at <= run_at AND coalesce(removed_at > run_at, true)
    GROUP BY run_at, sal_barcode
    HAVING sal_barcode IS NULL OR count(barcode) = 0
),
line_faults AS (
    SELECT run_at, max(txn_date) AS latest_fault
    FROM source_lines JOIN times ON entered_at <= run_at AND coalesce(removed_at > run_at, true)
    WHERE NOT complete
    GROUP BY run_at
),
runs AS (
    SELECT *, run_at NOT IN (FROM master_faults) AS masters_sound
    FROM refresh_runs LEFT JOIN line_faults USING (run_at)
),
outcomes AS (
    SELECT DISTINCT schedule, 0 AS run_no, NULL::TIMESTAMP AS run_at, NULL::DATE AS cutoff,
           false AS succeeded, NULL::TIMESTAMP AS synced_at
    FROM runs
    UNION ALL
    SELECT runs.schedule, runs.run_no, runs.run_at,
           greatest(synced_at::DATE - overlap_days, DATE '2000-01-01') AS next_cutoff,
           masters_sound AND coalesce(latest_fault < next_cutoff, true) AS sound,
           if(sound, runs.run_at, synced_at)
    FROM outcomes
    JOIN runs ON runs.schedule = outcomes.schedule AND runs.run_no = outcomes.run_no + 1
)
SELECT * FROM outcomes WHERE run_no > 0
