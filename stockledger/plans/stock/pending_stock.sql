-- uses: transfer_reconciliation
SELECT store_code, barcode, sal_barcode, sum(pending_qty)::DECIMAL(19, 4) AS pending_stock
FROM transfer_reconciliation
GROUP BY ALL
