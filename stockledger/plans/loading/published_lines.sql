-- The lines in the warehouse after each run: what a successful run staged, unless a later one
-- replaced that day.
-- uses: refresh_outcomes, source_lines
WITH windows AS (
    SELECT seen.schedule, seen.run_no, staging.run_at, staging.cutoff,
           (SELECT min(later.cutoff) FROM refresh_outcomes later
            WHERE later.schedule = seen.schedule AND later.succeeded
              AND later.run_no > staging.run_no AND later.run_no <= seen.run_no) AS replaced_from
    FROM refresh_outcomes seen
    JOIN refresh_outcomes staging
      ON staging.schedule = seen.schedule AND staging.run_no <= seen.run_no AND staging.succeeded
)
SELECT schedule, run_no, source_lines.* EXCLUDE (entered_at, removed_at, complete)
FROM windows JOIN source_lines ON entered_at <= run_at AND coalesce(removed_at > run_at, true)
WHERE txn_date >= cutoff AND coalesce(txn_date < replaced_from, true)
