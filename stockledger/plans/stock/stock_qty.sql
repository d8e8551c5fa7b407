-- uses: ledger_to_date
SELECT store_code, barcode, sal_barcode, sum(net)::DECIMAL(19, 4) AS stock_qty
FROM ledger_to_date
GROUP BY ALL
