-- uses: closing_balances
SELECT store_code, barcode, count(DISTINCT txn_date) AS stock_age_days
FROM closing_balances
WHERE closing > 0 OR day_before > 0
GROUP BY ALL
