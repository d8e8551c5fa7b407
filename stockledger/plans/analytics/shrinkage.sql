-- uses: ledger_to_date, price_master
SELECT store_code, date_trunc('month', txn_date)::DATE AS month,
       sum(if(source_type = 'DAMAGE', out_qty, 0))::DECIMAL(19, 4) AS damaged_qty,
       sum(if(source_type = 'ADJUSTMENT', out_qty, 0))::DECIMAL(19, 4) AS counted_short_qty,
       sum(if(source_type = 'ADJUSTMENT', in_qty, 0))::DECIMAL(19, 4) AS counted_over_qty,
       sum(-net * cpu)::DECIMAL(38, 8) AS loss_cost_value,
       count(*) - count(cpu) AS unpriced_lines
FROM ledger_to_date LEFT JOIN price_master USING (sal_barcode)
WHERE source_type IN ('DAMAGE', 'ADJUSTMENT')
GROUP BY ALL
