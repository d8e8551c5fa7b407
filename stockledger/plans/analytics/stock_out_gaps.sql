-- uses: stock_islands, ledger_to_date
SELECT island.store_code, island.barcode, island.island_end + 1 AS gap_start,
       coalesce(following.island_start - 1, DATE '2025-06-30') AS gap_end,
       gap_end - gap_start + 1 AS gap_days, following.island_id IS NOT NULL AS restocked,
       (SELECT coalesce(sum(sold), 0) FROM ledger_to_date line
        WHERE line.store_code = island.store_code AND line.barcode = island.barcode
          AND txn_date BETWEEN island.island_end - 27 AND island.island_end
       )::DECIMAL(19, 4) AS sold_before_qty
FROM stock_islands island
LEFT JOIN stock_islands following
  ON following.store_code = island.store_code AND following.barcode = island.barcode
 AND following.island_id = island.island_id + 1
WHERE island.island_end < DATE '2025-06-30'
