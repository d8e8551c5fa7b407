-- uses: sale_lines, stock_islands, route_lead_times, days_of_cover, store_master, loaded_products
WITH sales AS (
    SELECT store_code, barcode, txn_date, sum(sold)::DOUBLE AS demand
    FROM sale_lines
    GROUP BY ALL
    HAVING demand > 0
),
stocked AS (
    SELECT store_code, barcode,
           unnest(generate_series(greatest(island_start, DATE '2025-04-01'), island_end,
                                  INTERVAL 1 DAY))::DATE AS txn_date, 0 AS demand
    FROM stock_islands
),
days AS (
    SELECT store_code, barcode, txn_date, sum(demand) AS demand
    FROM (FROM sales UNION ALL FROM stocked)
    WHERE txn_date BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'
    GROUP BY ALL
),
demands AS (
    SELECT store_code, barcode, count(*) AS available_days, avg(demand) AS mean_demand,
           stddev_pop(demand) AS sd_demand
    FROM days
    WHERE store_code IN (SELECT store_code FROM store_master)
      AND barcode IN (SELECT barcode FROM loaded_products)
    GROUP BY store_code, barcode
    HAVING max(demand) > 0
),
leads AS (
    SELECT delivery_to AS store_code, sum(mean_days * timed_count) / sum(timed_count) AS days
    FROM route_lead_times
    WHERE timed_count > 0
    GROUP BY ROLLUP (delivery_to)
)
SELECT demands.*, coalesce(own.days, chain.days, 0) AS lead_days,
       mean_demand * (lead_days + 7) + 1.645 * sd_demand * sqrt(lead_days + 7) AS target_qty,
       greatest(on_hand_qty + pending_qty, 0)::DECIMAL(19, 4) AS position_qty,
       greatest(target_qty - position_qty, 0) AS order_qty
FROM demands
JOIN days_of_cover USING (store_code, barcode)
LEFT JOIN leads own USING (store_code)
LEFT JOIN (SELECT days FROM leads WHERE store_code IS NULL) chain ON true
