-- Every possible pair of each lot in order, accepted one at a time if both sides are free.
-- uses: receipt_exceptions, transfers_to_date
WITH RECURSIVE first_days AS (
    SELECT challan_no, delivery_to, barcode, sal_barcode,
           coalesce(min(txn_date) FILTER (is_dispatch), min(txn_date)) AS day
    FROM transfers_to_date
    GROUP BY challan_no, delivery_to, barcode, sal_barcode
),
loose_ends AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY challan_no, delivery_to, barcode, sal_barcode) AS id,
           (sent_qty - coalesce(received_qty, 0))::DECIMAL(19, 4) AS open_qty
    FROM receipt_exceptions JOIN first_days USING (challan_no, delivery_to, barcode, sal_barcode)
),
strays AS (FROM loose_ends WHERE finding = 'no_dispatch' AND received_qty > 0),
dispatches AS (FROM loose_ends WHERE finding IN ('not_received', 'short') AND open_qty > 0),
pairs AS MATERIALIZED (
    SELECT barcode, sal_barcode, [s.id, d.id] AS ends,
           row_number() OVER (PARTITION BY barcode, sal_barcode
                              ORDER BY abs(s.received_qty - d.open_qty), s.day - d.day, s.id, d.id)
               AS place
    FROM strays s JOIN dispatches d USING (barcode, sal_barcode)
    WHERE s.day - d.day BETWEEN 0 AND 60
      AND (s.delivery_to = d.delivery_to OR s.challan_no = d.challan_no)
),
walk AS (
    SELECT *, true AS accepted, ends AS taken FROM pairs WHERE place = 1
    UNION ALL
    SELECT pairs.*, NOT list_has_any(taken, pairs.ends) AS is_free,
           if(is_free, taken || pairs.ends, taken)
    FROM walk JOIN pairs USING (barcode, sal_barcode)
    WHERE pairs.place = walk.place + 1
)
SELECT s.challan_no, s.delivery_to, s.barcode, s.sal_barcode, s.day AS receive_date,
       s.received_qty, d.challan_no AS matched_challan_no, d.delivery_to AS matched_delivery_to,
       d.open_qty,
       CASE WHEN d.delivery_to = s.delivery_to THEN 'wrong_number'
            WHEN d.challan_no = s.challan_no THEN 'wrong_store' END AS reason
FROM strays s
LEFT JOIN (FROM walk WHERE accepted) ON ends[1] = s.id
LEFT JOIN dispatches d ON ends[2] = d.id
