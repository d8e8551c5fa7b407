-- uses: days_of_cover, store_master
WITH targets AS (
    SELECT *, greatest(sold_qty, 0) AS target, on_hand_qty - target AS spare,
           target - on_hand_qty - pending_qty AS need
    FROM days_of_cover SEMI JOIN store_master USING (store_code)
),
givers AS (
    SELECT barcode, store_code AS from_store, spare,
           sum(spare) OVER (PARTITION BY barcode ORDER BY spare DESC, store_code) AS given
    FROM targets WHERE spare > 0
),
takers AS (
    SELECT barcode, store_code AS to_store, need,
           sum(need) OVER (PARTITION BY barcode ORDER BY need DESC, store_code) AS taken
    FROM targets WHERE need > 0 AND target > 0
)
SELECT barcode, from_store, to_store,
       (least(given, taken) - greatest(given - spare, taken - need))::DECIMAL(19, 4) AS move_qty
FROM givers JOIN takers USING (barcode)
WHERE move_qty > 0
