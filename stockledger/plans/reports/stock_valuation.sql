-- uses: lot_quantities, price_master
SELECT store_code, lot_quantities.barcode, sal_barcode, cpu, mrp, COLUMNS('_qty$'),
       (COLUMNS('(.*)_stock_qty') * cpu)::DECIMAL(38, 8) AS '\1_cost_value',
       (COLUMNS('(.*)_stock_qty') * mrp)::DECIMAL(38, 8) AS '\1_sal_value'
FROM lot_quantities LEFT JOIN price_master USING (sal_barcode)
