-- uses: ledger_to_date
WITH lots AS (
    SELECT barcode, sal_barcode,
           min(txn_date) FILTER (source_type = 'PURCHASE') AS first_purchase_date,
           sum(net) FILTER (source_type LIKE 'PURCHASE%')::DECIMAL(19, 4) AS bought_qty,
           sum(sold)::DECIMAL(19, 4) AS sold_qty
    FROM ledger_to_date
    GROUP BY ALL
    HAVING first_purchase_date IS NOT NULL
),
progress AS (
    SELECT barcode, sal_barcode, txn_date,
           sum(sold) OVER (PARTITION BY barcode, sal_barcode ORDER BY txn_date) AS sold_so_far
    FROM ledger_to_date WHERE source_type = 'SALE'
)
SELECT lots.*, if(bought_qty > 0, sold_qty::DOUBLE / bought_qty::DOUBLE, NULL) AS sell_through,
       min(txn_date) FILTER (bought_qty > 0 AND sold_so_far * 2 >= bought_qty) AS half_sold_date
FROM lots LEFT JOIN progress USING (barcode, sal_barcode)
GROUP BY ALL
