-- uses: ledger_to_date, closing_balances, loaded_products
SELECT store_code, category, coalesce(sum(sold), 0)::DECIMAL(19, 4) AS sold_qty,
       sum(greatest(closing, 0))::DOUBLE / 181 AS avg_stock_qty,
       sold_qty::DOUBLE / nullif(avg_stock_qty, 0) AS turnover
FROM (FROM ledger_to_date UNION ALL BY NAME FROM closing_balances)
JOIN loaded_products USING (barcode)
WHERE txn_date >= DATE '2025-01-01'
GROUP BY store_code, category
