-- uses: transfers_to_date
SELECT challan_no, delivery_to, barcode, sal_barcode,
       sum(qty) FILTER (is_dispatch)::DECIMAL(19, 4) AS sent_qty,
       sum(qty) FILTER (NOT is_dispatch)::DECIMAL(19, 4) AS received_qty,
       CASE WHEN sent_qty IS NULL THEN 'no_dispatch'
            WHEN received_qty IS NULL THEN 'not_received'
            WHEN received_qty > sent_qty THEN 'over'
            WHEN received_qty < sent_qty THEN 'short'
            WHEN min(txn_date) < min(txn_date) FILTER (is_dispatch) THEN 'early' END AS finding
FROM transfers_to_date
GROUP BY challan_no, delivery_to, barcode, sal_barcode
HAVING finding IS NOT NULL
