-- uses: closing_balances
WITH starts AS (FROM closing_balances WHERE closing > 0 AND day_before <= 0),
empty_days AS (FROM closing_balances WHERE closing <= 0)
SELECT starts.store_code, starts.barcode, starts.sal_barcode, starts.txn_date AS cycle_start,
       coalesce(empty_days.txn_date, starts.as_of) AS cycle_end
FROM starts
ASOF LEFT JOIN empty_days
  ON starts.store_code = empty_days.store_code AND starts.barcode = empty_days.barcode
 AND starts.sal_barcode = empty_days.sal_barcode AND starts.txn_date < empty_days.txn_date
