-- uses: closing_balances
SELECT txn_date AS snapshot_date, store_code, barcode, sal_barcode,
       closing::DECIMAL(19, 4) AS stock_qty
FROM closing_balances
WHERE txn_date >= DATE '2024-07-31' AND txn_date = last_day(txn_date) AND closing <> 0
