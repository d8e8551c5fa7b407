-- uses: ledger_to_date
SELECT store_code, barcode
FROM ledger_to_date
GROUP BY ALL
HAVING sum(abs(in_qty)) + sum(abs(out_qty)) > 0
