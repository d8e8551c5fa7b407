-- Every key's balance on every calendar day from its first line on, and on the day before.
-- uses: ledger_to_date, daily_net
WITH calendar AS (
    SELECT store_code, barcode, sal_barcode, as_of,
           unnest(generate_series(min(txn_date), as_of, INTERVAL 1 DAY))::DATE AS txn_date
    FROM ledger_to_date
    GROUP BY store_code, barcode, sal_barcode, as_of
)
SELECT calendar.*,
       sum(net_qty) OVER (PARTITION BY store_code, barcode, sal_barcode ORDER BY txn_date)
           AS closing,
       closing - coalesce(net_qty, 0) AS day_before
FROM calendar LEFT JOIN daily_net USING (store_code, barcode, sal_barcode, txn_date)
