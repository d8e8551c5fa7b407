-- A stop changes nothing, and a restart or repeat equals an uninterrupted run.
-- uses: published_totals
SELECT phase, table_name, rows_published, qty_total, last_synced_date
FROM published_totals
JOIN (VALUES ('before', 1), ('stopped', 1), ('restarted', 2), ('repeated', 2)) AS p(phase, run_no)
    USING (run_no)
WHERE schedule = 'from_april'
