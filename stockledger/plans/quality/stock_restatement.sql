-- uses: source_lines
WITH postings AS (
    SELECT if(table_name = 'store_delivery_receive', delivery_to, store_code) AS store_code,
           barcode, sal_barcode, entered_at, removed_at,
           coalesce(upper(trim(status, ' ')), '') AS verdict,
           CASE WHEN table_name IN ('store_delivery_receive', 'inv_tracking_summary') THEN qty
                WHEN table_name = 'sale' THEN other_qty - qty
                WHEN verdict = 'REJECTED' THEN 0
                WHEN table_name = 'purchase_rcv_details' THEN if(verdict = 'PENDING', 0, qty)
                ELSE -qty END AS net_qty,
           entered_at <= TIMESTAMP '2025-05-31 23:00:00'
               AND coalesce(removed_at > TIMESTAMP '2025-05-31 23:00:00', true) AS seen_then
    FROM source_lines
    WHERE complete AND txn_date <= DATE '2025-05-31'
)
SELECT store_code, barcode, sal_barcode,
       sum(if(seen_then, net_qty, 0))::DECIMAL(19, 4) AS reported_qty,
       sum(if(removed_at IS NULL, net_qty, 0))::DECIMAL(19, 4) AS restated_qty,
       (restated_qty - reported_qty)::DECIMAL(19, 4) AS change_qty
FROM postings
GROUP BY store_code, barcode, sal_barcode
HAVING change_qty <> 0
