-- uses: report_settings = watch_list_settings, valued_lots
SELECT store_name, sum(COLUMNS('_qty$'))::DECIMAL(19, 4), sum(COLUMNS('_value$'))
FROM valued_lots JOIN report_settings ON list_contains(stores, store_code)
WHERE category IN ('Home', 'Toys', 'Beauty')
  AND sub_category IN ('Cushions', 'Plush', 'Storage', 'Accessories')
GROUP BY store_name
