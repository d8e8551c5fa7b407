-- Shown positions with their masters' columns. The 13 measures are the columns that end in _qty
-- or _value.
-- uses: shown_positions, store_master, loaded_products, price_master
SELECT *,
       (COLUMNS('(.*)_stock_qty') * cpu)::DECIMAL(38, 8) AS '\1_cost_value',
       (COLUMNS('(.*)_stock_qty') * mrp)::DECIMAL(38, 8) AS '\1_sal_value'
FROM shown_positions
JOIN store_master USING (store_code)
JOIN loaded_products USING (barcode)
LEFT JOIN (SELECT * EXCLUDE (barcode) FROM price_master) USING (sal_barcode)
