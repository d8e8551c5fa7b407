-- Every fact row that the source ever held from 2000 on, and whether it has its required values.
WITH feeds AS (
    SELECT 'purchase_rcv_details' AS table_name, memo_no AS doc_no, purchase_date AS business_time,
           store_code, NULL::VARCHAR AS delivery_to, barcode, sal_barcode, pur_price AS cpu,
           sal_price AS mrp, pur_qty AS qty, NULL::DECIMAL(18, 4) AS other_qty, status,
           entered_at, removed_at
    FROM erp_purchase_rcv_details
    UNION ALL
    SELECT 'store_delivery_details', challan_no, delivery_date, store_code, delivery_to, barcode,
           sal_barcode, cpu, sal_price, del_qty, NULL, status, entered_at, removed_at
    FROM erp_store_delivery_details
    UNION ALL
    SELECT 'store_delivery_receive', challan_no, receive_date, store_code, delivery_to, barcode,
           sal_barcode, cpu, sal_price, rcv_qty, del_qty, status, entered_at, removed_at
    FROM erp_store_delivery_receive
    UNION ALL
    SELECT 'store_dml', ref_no, dml_date, store_code, NULL, barcode,
           sal_barcode, cpu, sal_price, dml_qty, NULL, status, entered_at, removed_at
    FROM erp_store_dml
    UNION ALL
    SELECT 'purchase_return_details', challan_no, rtn_dt, store_code, NULL, barcode,
           sal_barcode, cpu, sal_price, rtn_qty, NULL, status, entered_at, removed_at
    FROM erp_purchase_return_details
    UNION ALL
    SELECT 'inv_tracking_summary', sessionid, scanstartdate, store_code, NULL, barcode,
           sbarcode, cpu, mrp, adjqty, NULL, NULL, entered_at, removed_at
    FROM erp_inv_tracking_summary
    UNION ALL
    SELECT 'sale', invoice_no, invoice_dt, store_code, NULL, barcode,
           sal_barcode, cpu, mrp, sqty, rqty, NULL, entered_at, removed_at
    FROM erp_sale
)
SELECT table_name, doc_no, business_time::DATE AS txn_date, store_code, delivery_to, barcode,
       sal_barcode, cpu, mrp, qty, other_qty, status, entered_at, removed_at,
       store_code IS NOT NULL AND barcode IS NOT NULL AND sal_barcode IS NOT NULL
           AND qty IS NOT NULL
           AND (doc_no IS NOT NULL OR table_name = 'inv_tracking_summary')
           AND (delivery_to IS NOT NULL OR table_name NOT LIKE 'store_delivery%')
           AND (other_qty IS NOT NULL OR table_name <> 'sale') AS complete
FROM feeds
WHERE business_time >= TIMESTAMP '2000-01-01'
