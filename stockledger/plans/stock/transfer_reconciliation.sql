-- uses: transfers_to_date
WITH matched AS (
    SELECT challan_no, delivery_to AS store_code, barcode, sal_barcode,
           sum(qty)::DECIMAL(19, 4) AS sent_qty,
           (SELECT coalesce(sum(qty), 0) FROM transfers_to_date receipt
            WHERE NOT receipt.is_dispatch AND receipt.challan_no = sent.challan_no
              AND receipt.barcode = sent.barcode AND receipt.sal_barcode = sent.sal_barcode
           )::DECIMAL(19, 4) AS received_qty
    FROM transfers_to_date sent
    WHERE is_dispatch
    GROUP BY challan_no, delivery_to, barcode, sal_barcode
)
SELECT *, if(sent_qty > received_qty, sent_qty - received_qty, 0)::DECIMAL(19, 4) AS pending_qty
FROM matched
