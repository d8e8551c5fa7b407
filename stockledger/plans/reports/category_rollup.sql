-- uses: valued_lots
SELECT ['sub_category', 'category', 'total'][1 + grouping(category) + grouping(sub_category)]
           AS level_name,
       category, sub_category, count(DISTINCT barcode) AS product_count,
       sum(COLUMNS('_qty$'))::DECIMAL(19, 4), sum(COLUMNS('_value$'))
FROM valued_lots
GROUP BY ROLLUP (category, sub_category)
HAVING count(*) > 0
