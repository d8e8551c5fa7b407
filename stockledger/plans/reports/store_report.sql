-- uses: valued_lots
SELECT store_name, sum(COLUMNS('_qty$'))::DECIMAL(19, 4), sum(COLUMNS('_value$'))
FROM valued_lots
GROUP BY store_name
