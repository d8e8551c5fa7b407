-- uses: stock_qty
SELECT * FROM stock_qty WHERE stock_qty.stock_qty <> 0
