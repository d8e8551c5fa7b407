-- uses: transfer_reconciliation, transfers_to_date, price_master
WITH ages AS (
    SELECT challan_no, delivery_to AS store_code, barcode, sal_barcode,
           DATE '2025-06-30' - min(txn_date) AS age
    FROM transfers_to_date WHERE is_dispatch GROUP BY ALL
)
SELECT store_code,
       CASE WHEN age > 90 THEN '91+' WHEN age > 30 THEN '31-90' WHEN age > 7 THEN '8-30'
            ELSE '0-7' END AS age_band,
       count(DISTINCT challan_no) AS document_count,
       sum(pending_qty)::DECIMAL(19, 4) AS pending_qty,
       sum(pending_qty * cpu)::DECIMAL(38, 8) AS pending_cost_value
FROM transfer_reconciliation
JOIN ages USING (challan_no, store_code, barcode, sal_barcode)
LEFT JOIN price_master USING (sal_barcode)
WHERE transfer_reconciliation.pending_qty > 0
GROUP BY ALL
