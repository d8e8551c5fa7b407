-- uses: ledger_to_date
SELECT store_code, barcode, sal_barcode, txn_date, sum(net)::DECIMAL(19, 4) AS net_qty
FROM ledger_to_date
GROUP BY ALL
