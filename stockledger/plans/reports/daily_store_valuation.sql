-- Every day's report, each worked out on its own.
-- uses: ledger_to_date, transfers_to_date, store_master, loaded_products, price_master
WITH days AS (SELECT DATE '2025-01-01' + n::INT AS report_date FROM range(181) AS offsets(n)),
transfers AS (
    SELECT report_date, delivery_to AS store_code, barcode, sal_barcode,
           sum(qty) FILTER (is_dispatch) - sum(sum(if(is_dispatch, 0, qty)))
               OVER (PARTITION BY report_date, challan_no, barcode, sal_barcode) AS pending
    FROM days JOIN transfers_to_date ON txn_date <= report_date
    GROUP BY report_date, challan_no, delivery_to, barcode, sal_barcode
),
lines AS (
    FROM days JOIN ledger_to_date ON txn_date <= report_date
    UNION ALL BY NAME
    FROM transfers WHERE pending > 0
),
shown AS (
    SELECT report_date, store_code, sum(net) AS on_hand, sum(pending) AS pending,
           sum(net * cpu) AS cost_value, sum(net * mrp) AS sal_value
    FROM lines
    SEMI JOIN loaded_products USING (barcode)
    LEFT JOIN price_master USING (sal_barcode)
    GROUP BY report_date, store_code, lines.barcode
    HAVING store_code = '100010001' OR sum(abs(in_qty) + abs(out_qty)) > 0
)
SELECT store_code, report_date,
       coalesce(sum(on_hand), 0)::DECIMAL(19, 4) AS on_hand_stock_qty,
       coalesce(sum(pending), 0)::DECIMAL(19, 4) AS pending_stock_qty,
       coalesce(sum(cost_value), 0)::DECIMAL(38, 8) AS on_hand_cost_value,
       coalesce(sum(sal_value), 0)::DECIMAL(38, 8) AS on_hand_sal_value
FROM (FROM store_master, days) LEFT JOIN shown USING (store_code, report_date)
GROUP BY ALL
