-- uses: daily_net
SELECT *, (sum(net_qty) OVER days)::DECIMAL(19, 4) AS running_balance,
       (sum(net_qty) OVER (days ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))::DECIMAL(19, 4)
           AS prev_balance,
       lead(txn_date) OVER days AS next_txn_date,
       (sum(net_qty) OVER days + lead(net_qty) OVER days)::DECIMAL(19, 4) AS next_balance
FROM daily_net
WINDOW days AS (PARTITION BY store_code, barcode, sal_barcode ORDER BY txn_date)
