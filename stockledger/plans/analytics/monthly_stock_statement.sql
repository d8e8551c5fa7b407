-- uses: ledger_to_date
WITH lines AS (SELECT *, date_trunc('month', txn_date)::DATE AS month FROM ledger_to_date)
SELECT store_code, barcode, month,
       (sum(sum(net)) OVER months - sum(net))::DECIMAL(19, 4) AS opening_qty,
       sum(if(source_type = 'PURCHASE', net, 0))::DECIMAL(19, 4) AS purchase_qty,
       sum(if(source_type = 'DELIVERY_RECEIVE', net, 0))::DECIMAL(19, 4) AS receipt_qty,
       sum(if(source_type = 'SALE', net, 0))::DECIMAL(19, 4) AS sale_qty,
       sum(if(source_type = 'ADJUSTMENT', net, 0))::DECIMAL(19, 4) AS adjustment_qty,
       sum(if(source_type = 'DELIVERY_DISPATCH', net, 0))::DECIMAL(19, 4) AS dispatch_qty,
       sum(if(source_type = 'DAMAGE', net, 0))::DECIMAL(19, 4) AS damage_qty,
       sum(if(source_type = 'PURCHASE_RETURN', net, 0))::DECIMAL(19, 4) AS purchase_return_qty,
       (sum(sum(net)) OVER months)::DECIMAL(19, 4) AS closing_qty
FROM lines
GROUP BY store_code, barcode, month
WINDOW months AS (PARTITION BY store_code, barcode ORDER BY month)
