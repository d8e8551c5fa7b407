-- uses: closing_balances
SELECT store_code, barcode, sal_barcode, min(txn_date) AS first_stock_date,
       max(txn_date) AS last_stock_date, count(*) AS stock_age_days
FROM closing_balances
WHERE closing > 0 OR day_before > 0
GROUP BY ALL
