-- The shown positions of every dated report request, each worked out on its own.
-- uses: report_requests, stock_ledger, posted_lines
WITH asked AS (
    SELECT request_id, as_of_date, store_code
    FROM report_requests
    JOIN (SELECT store_code FROM stock_ledger UNION SELECT delivery_to FROM posted_lines)
      ON store_codes IS NULL OR list_contains(store_codes, store_code)
),
transfers AS (
    SELECT request_id, as_of_date, doc_no, delivery_to AS store_code, barcode, sal_barcode,
           sum(qty) FILTER (table_name = 'store_delivery_details') AS sent,
           sum(sum(if(table_name = 'store_delivery_receive', qty, 0)))
               OVER (PARTITION BY request_id, doc_no, barcode, sal_barcode) AS received
    FROM asked JOIN posted_lines ON delivery_to = asked.store_code AND txn_date <= as_of_date
    GROUP BY request_id, as_of_date, doc_no, delivery_to, barcode, sal_barcode
),
lines AS (
    SELECT *, in_qty - out_qty AS net, 0 AS pending
    FROM asked JOIN stock_ledger USING (store_code) WHERE txn_date <= as_of_date
    UNION ALL BY NAME
    SELECT *, 0 AS net, greatest(sent - received, 0) AS pending
    FROM transfers WHERE sent IS NOT NULL
)
SELECT request_id, store_code, barcode, sal_barcode,
       sum(if(txn_date < as_of_date, net, 0))::DECIMAL(19, 4) AS opening_stock_qty,
       sum(net)::DECIMAL(19, 4) AS on_hand_stock_qty,
       sum(pending)::DECIMAL(19, 4) AS pending_stock_qty,
       sum(net + pending)::DECIMAL(19, 4) AS gross_stock_qty,
       sum(if(source_type = 'SALE', -net, 0))::DECIMAL(19, 4) AS lt_sale_qty
FROM lines
GROUP BY request_id, store_code, barcode, sal_barcode
QUALIFY store_code = '100010001'
     OR sum(sum(abs(in_qty) + abs(out_qty))) OVER (PARTITION BY request_id, store_code, barcode) > 0
