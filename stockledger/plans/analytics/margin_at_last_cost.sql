-- uses: sale_lines, posted_lines
WITH costs AS (
    SELECT sal_barcode, txn_date, max(cpu) AS unit_cost
    FROM posted_lines
    WHERE table_name = 'purchase_rcv_details' AND cpu IS NOT NULL
    GROUP BY ALL
),
lines AS (
    SELECT *, unit_cost IS NOT NULL AND mrp IS NOT NULL AS costed
    FROM (FROM sale_lines WHERE txn_date <= DATE '2025-06-30')
    ASOF LEFT JOIN costs USING (sal_barcode, txn_date)
)
SELECT store_code, month, count(*) AS line_count, count(*) FILTER (NOT costed) AS uncosted_lines,
       sum(if(costed, sold * mrp, 0))::DECIMAL(38, 8) AS revenue,
       sum(if(costed, sold * unit_cost, 0))::DECIMAL(38, 8) AS cost,
       revenue - cost AS margin
FROM lines
GROUP BY store_code, month
