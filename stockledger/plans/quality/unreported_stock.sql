-- uses: stock_position, store_master, loaded_products
SELECT store_code, barcode, sal_barcode,
       CASE WHEN store_code NOT IN (SELECT store_code FROM store_master) THEN 'unknown_store'
            WHEN barcode NOT IN (SELECT barcode FROM loaded_products) THEN 'unknown_product'
            WHEN NOT passes_gate THEN 'no_history' END AS reason,
       on_hand_qty, pending_qty
FROM stock_position
WHERE reason IS NOT NULL
