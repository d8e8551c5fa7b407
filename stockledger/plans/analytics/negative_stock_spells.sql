-- uses: closing_balances
SELECT store_code, barcode, sal_barcode, min(txn_date) AS spell_start, max(txn_date) AS spell_end,
       min(closing)::DECIMAL(19, 4) AS lowest_balance, bool_or(txn_date = as_of) AS still_negative
FROM (
    SELECT *, txn_date - rank() OVER (PARTITION BY store_code, barcode, sal_barcode
                                      ORDER BY txn_date)::INT AS run
    FROM closing_balances WHERE closing < 0
)
GROUP BY store_code, barcode, sal_barcode, run
