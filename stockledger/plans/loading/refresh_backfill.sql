-- uses: published_lines
SELECT table_name, date_trunc('month', txn_date)::DATE AS month,
       count(*) FILTER (run_no = 2) AS lines_before,
       count(*) FILTER (run_no = 3) AS lines_after,
       sum(if(run_no = 2, qty, 0))::DECIMAL(19, 4) AS qty_before,
       sum(if(run_no = 3, qty, 0))::DECIMAL(19, 4) AS qty_after
FROM published_lines
WHERE schedule = 'monthly' AND run_no IN (2, 3)
GROUP BY ALL
