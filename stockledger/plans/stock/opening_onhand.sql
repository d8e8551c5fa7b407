-- uses: ledger_to_date
SELECT store_code, barcode, sal_barcode,
       sum(if(txn_date < as_of, net, 0))::DECIMAL(19, 4) AS opening_qty,
       sum(net)::DECIMAL(19, 4) AS onhand_qty
FROM ledger_to_date
GROUP BY ALL
