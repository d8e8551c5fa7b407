-- The five quantities of every stock key.
-- uses: stock_position, lifetime_sales
SELECT store_code, barcode, sal_barcode, opening_qty AS opening_stock_qty,
       on_hand_qty AS on_hand_stock_qty, pending_qty AS pending_stock_qty,
       (on_hand_qty + pending_qty)::DECIMAL(19, 4) AS gross_stock_qty,
       coalesce(lt_sale_qty, 0) AS lt_sale_qty, passes_gate
FROM stock_position LEFT JOIN lifetime_sales USING (store_code, barcode, sal_barcode)
