-- uses: ledger_to_date
SELECT store_code, barcode, sal_barcode, sum(sold)::DECIMAL(19, 4) AS lt_sale_qty
FROM ledger_to_date
WHERE source_type = 'SALE'
GROUP BY ALL
