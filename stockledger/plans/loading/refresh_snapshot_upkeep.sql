-- Every run's snapshots from all of its published lines, against those of the run before.
-- uses: refresh_outcomes, published_lines
WITH month_ends AS (
    SELECT run_no, last_day(month::DATE) AS snapshot_date
    FROM refresh_outcomes,
         generate_series(DATE '2000-01-01', synced_at::DATE, INTERVAL 1 MONTH) AS months(month)
    WHERE schedule = 'with_backfill' AND snapshot_date <= synced_at::DATE
),
months AS (
    SELECT run_no, last_day(txn_date) AS month_end,
           if(table_name = 'store_delivery_receive', delivery_to, store_code) AS store,
           barcode, sal_barcode,
           sum(CASE WHEN table_name = 'sale' THEN other_qty::DECIMAL(19, 4) - qty
                    WHEN table_name IN ('purchase_rcv_details', 'store_delivery_receive',
                                        'inv_tracking_summary') THEN qty
                    ELSE -qty END) AS net
    FROM published_lines
    WHERE schedule = 'with_backfill'
      AND CASE upper(trim(status, ' '))
              WHEN 'REJECTED' THEN table_name = 'store_delivery_receive'
              WHEN 'PENDING' THEN table_name <> 'purchase_rcv_details'
              ELSE true END
    GROUP BY ALL
),
balances AS (
    SELECT run_no, snapshot_date, store AS store_code, barcode, sal_barcode, sum(net) AS qty
    FROM month_ends JOIN months USING (run_no)
    WHERE month_end <= snapshot_date
    GROUP BY ALL
)
SELECT (run_no + later)::BIGINT AS run_no, snapshot_date, store_code, barcode, sal_barcode,
       sum(qty * later)::DECIMAL(19, 4) AS qty_before,
       sum(qty * (1 - later))::DECIMAL(19, 4) AS qty_after
FROM balances, (VALUES (0), (1)) AS sides(later)
WHERE balances.run_no + later <= 5
GROUP BY ALL
HAVING qty_before <> qty_after
