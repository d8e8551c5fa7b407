-- uses: stock_position, ledger_to_date
WITH products AS (
    SELECT store_code, barcode, sum(on_hand_qty)::DECIMAL(19, 4) AS on_hand_qty,
           sum(pending_qty)::DECIMAL(19, 4) AS pending_qty,
           coalesce(sum(sold), 0)::DECIMAL(19, 4) AS sold_qty
    FROM (FROM stock_position
          UNION ALL BY NAME FROM ledger_to_date WHERE txn_date >= DATE '2025-06-03')
    GROUP BY ALL
)
SELECT *, CASE WHEN sold_qty > 0
               THEN (greatest(on_hand_qty + pending_qty, 0) * 28)::DOUBLE / sold_qty::DOUBLE
          END AS cover_days
FROM products
