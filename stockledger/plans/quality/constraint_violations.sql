-- uses: source_lines, source_duplicate_keys
WITH required(table_name, column_names) AS (VALUES
    ('store', 'store_code store_name'),
    ('product_file', 'barcode'),
    ('product_stock', 'barcode sal_barcode'),
    ('purchase_rcv_details', 'store_code barcode sal_barcode pur_qty challan_no txn_date'),
    ('store_delivery_details',
     'delivery_from barcode sal_barcode del_qty challan_no txn_date delivery_to'),
    ('store_delivery_receive',
     'delivery_from barcode sal_barcode rcv_qty challan_no txn_date delivery_to'),
    ('store_dml', 'store_code barcode sal_barcode dml_qty challan_no txn_date'),
    ('purchase_return_details', 'store_code barcode sal_barcode rtn_qty challan_no txn_date'),
    ('inv_tracking_summary', 'store_code barcode sal_barcode adj_qty'),
    ('sale', 'store_code barcode sal_barcode sale_qty invoice_no txn_date rtn_qty')
),
-- Each staged row's required values, in the order of the names above.
staged(table_name, cells) AS (
    SELECT 'store', [store_code, store_name] FROM erp_store WHERE removed_at IS NULL
    UNION ALL
    SELECT 'product_file', [barcode] FROM erp_product_file WHERE removed_at IS NULL
    UNION ALL
    SELECT 'product_stock', [max(barcode), sal_barcode]
    FROM erp_product_stock WHERE removed_at IS NULL GROUP BY sal_barcode
    UNION ALL
    SELECT table_name, [store_code, barcode, sal_barcode, qty::VARCHAR, doc_no, txn_date::VARCHAR,
                        if(table_name = 'sale', other_qty::VARCHAR, delivery_to)]
    FROM source_lines WHERE removed_at IS NULL
),
rules AS (
    SELECT table_name, unnest(split(column_names, ' ')) AS column_name,
           generate_subscripts(split(column_names, ' '), 1) AS cell
    FROM required
)
SELECT table_name, column_name, 'not_null' AS rule_name,
       count(cells) FILTER (cells[cell] IS NULL) AS violations
FROM rules LEFT JOIN staged USING (table_name)
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'primary_key', coalesce(sum(row_count), 0)::BIGINT
FROM (VALUES ('store', 'store_code'), ('product_file', 'barcode'), ('product_stock', 'sal_barcode'))
    AS primary_keys(table_name, column_name)
LEFT JOIN source_duplicate_keys USING (table_name)
GROUP BY ALL
