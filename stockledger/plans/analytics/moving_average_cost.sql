-- uses: posted_lines, stock_ledger
WITH RECURSIVE purchases AS (
    SELECT barcode, txn_date, rank() OVER (PARTITION BY barcode ORDER BY txn_date) AS step,
           sum(qty)::DECIMAL(19, 4) AS bought_qty, sum(qty::DECIMAL(19, 4) * cpu)::DOUBLE AS spend,
           (SELECT greatest(sum(in_qty) - sum(out_qty), 0) FROM stock_ledger line
            WHERE line.barcode = bought.barcode AND line.txn_date < bought.txn_date
           )::DECIMAL(19, 4) AS held_qty
    FROM posted_lines bought
    WHERE table_name = 'purchase_rcv_details' AND qty > 0 AND cpu IS NOT NULL
      AND txn_date <= DATE '2025-06-30'
    GROUP BY barcode, txn_date
),
averages AS (
    SELECT barcode, step, spend / bought_qty AS avg_cost FROM purchases WHERE step = 1
    UNION ALL
    SELECT purchases.barcode, purchases.step,
           (held_qty * avg_cost + spend) / (held_qty + bought_qty)
    FROM averages
    JOIN purchases ON purchases.barcode = averages.barcode AND purchases.step = averages.step + 1
)
SELECT barcode, txn_date, bought_qty, held_qty, avg_cost
FROM purchases JOIN averages USING (barcode, step)
