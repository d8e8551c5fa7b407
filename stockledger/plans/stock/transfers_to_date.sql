-- The posted dispatches and receipts through the report day, to the requested stores.
-- uses: posted_lines, report_settings
SELECT doc_no AS challan_no, store_code AS delivery_from, delivery_to, barcode, sal_barcode,
       txn_date, qty, table_name = 'store_delivery_details' AS is_dispatch
FROM posted_lines JOIN report_settings ON txn_date <= as_of
WHERE delivery_to IS NOT NULL AND coalesce(list_contains(stores, delivery_to), true)
