-- uses: ledger_to_date, price_master
SELECT store_code, ledger_to_date.barcode, sum(net)::DECIMAL(19, 4) AS on_hand_qty,
       max(txn_date) FILTER (source_type = 'SALE' AND out_qty > 0) AS last_sale_date,
       sum(net * cpu)::DECIMAL(38, 8) AS on_hand_cost_value
FROM ledger_to_date LEFT JOIN price_master USING (sal_barcode)
GROUP BY ALL
HAVING on_hand_qty > 0 AND min(txn_date) < DATE '2025-04-02'
   AND coalesce(last_sale_date < DATE '2025-04-02', true)
