-- The loaded sale lines with their net sold quantity.
-- uses: load_fact_lines
SELECT *, date_trunc('month', txn_date)::DATE AS month, qty::DECIMAL(19, 4) - other_qty AS sold
FROM load_fact_lines
WHERE table_name = 'sale'
