-- uses: valued_lots, lot_stock_period, report_settings
SELECT (SELECT as_of FROM report_settings) AS report_date, store_name, barcode, sal_barcode,
       user_barcode, category, sub_category, item_name, cpu, mrp, COLUMNS('_qty$|_value$'),
       stock_age_days
FROM valued_lots LEFT JOIN lot_stock_period USING (store_code, barcode, sal_barcode)
