-- uses: sale_lines
WITH revenues AS (
    SELECT barcode, sum(sold * mrp)::DECIMAL(38, 8) AS revenue
    FROM sale_lines
    WHERE txn_date BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
    GROUP BY barcode
    HAVING revenue > 0
),
ranked AS (
    SELECT *, rank() OVER best_first AS revenue_rank, sum(revenue) OVER best_first AS earned,
           sum(revenue) OVER () AS total
    FROM revenues
    WINDOW best_first AS (ORDER BY revenue DESC, barcode)
)
SELECT barcode, revenue, revenue_rank, earned::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN (earned - revenue) * 100 < total * 80 THEN 'A'
            WHEN (earned - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
