-- uses: opening_onhand, pending_stock, store_history
SELECT store_code, barcode, sal_barcode,
       coalesce(opening_qty, 0) AS opening_qty, coalesce(onhand_qty, 0) AS on_hand_qty,
       coalesce(pending_stock.pending_stock, 0) AS pending_qty,
       store_history.barcode IS NOT NULL AS has_history,
       has_history OR store_code = '100010001' AS passes_gate
FROM opening_onhand
FULL JOIN pending_stock USING (store_code, barcode, sal_barcode)
LEFT JOIN store_history USING (store_code, barcode)
