-- uses: report_settings = year_end_settings, ledger_to_date, stock_qty, pending_stock
-- uses: lot_report, product_report, store_report
SELECT relation_name, row_count, coalesce(qty, 0)::DECIMAL(19, 4) AS qty_total
FROM (
    SELECT 'stock_ledger', count(*), sum(net) FROM ledger_to_date
    UNION ALL SELECT 'stock_qty', count(*), sum(stock_qty) FROM stock_qty
    UNION ALL SELECT 'pending_stock', count(*), sum(pending_stock) FROM pending_stock
    UNION ALL SELECT 'lot_report', count(*), sum(on_hand_stock_qty) FROM lot_report
    UNION ALL SELECT 'product_report', count(*), sum(on_hand_stock_qty) FROM product_report
    UNION ALL SELECT 'store_report', count(*), sum(on_hand_stock_qty) FROM store_report
) AS relations(relation_name, row_count, qty)
