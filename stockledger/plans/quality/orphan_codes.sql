-- uses: stock_ledger, store_master, loaded_products, price_master
SELECT code_kind, code, count(*) AS line_count, min(txn_date) AS first_date,
       max(txn_date) AS last_date, (sum(in_qty) - sum(out_qty))::DECIMAL(19, 4) AS net_qty
FROM (
    SELECT 'store' AS code_kind, store_code AS code, *
    FROM stock_ledger ANTI JOIN store_master USING (store_code)
    UNION ALL
    SELECT 'product', barcode, * FROM stock_ledger ANTI JOIN loaded_products USING (barcode)
    UNION ALL
    SELECT 'lot', sal_barcode, * FROM stock_ledger ANTI JOIN price_master USING (sal_barcode)
)
GROUP BY ALL
