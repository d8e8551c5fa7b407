-- uses: posted_lines
WITH kinds(table_name, source_type, inward) AS (VALUES
    ('purchase_rcv_details', 'PURCHASE', true),
    ('store_delivery_receive', 'DELIVERY_RECEIVE', true),
    ('sale', 'SALE', false),
    ('inv_tracking_summary', 'ADJUSTMENT', NULL),
    ('store_delivery_details', 'DELIVERY_DISPATCH', false),
    ('store_dml', 'DAMAGE', false),
    ('purchase_return_details', 'PURCHASE_RETURN', false)
)
SELECT if(source_type = 'DELIVERY_RECEIVE', delivery_to, store_code) AS store_code,
       barcode, sal_barcode, txn_date,
       CASE WHEN source_type = 'SALE' THEN other_qty
            WHEN coalesce(inward, qty > 0) THEN qty ELSE 0 END AS in_qty,
       CASE WHEN NOT inward THEN qty
            WHEN inward IS NULL AND qty < 0 THEN abs(qty) ELSE 0 END AS out_qty,
       source_type
FROM posted_lines JOIN kinds USING (table_name)
