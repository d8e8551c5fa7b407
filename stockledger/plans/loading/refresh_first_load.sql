-- uses: published_totals
SELECT table_name, succeeded, cutoff, rows_published AS rows_staged, rows_published, qty_total
FROM published_totals
WHERE schedule = 'monthly' AND run_no = 1
