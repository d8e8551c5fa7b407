-- uses: ledger_to_date, stock_qty
WITH inflows AS (
    SELECT store_code, barcode, sal_barcode, stock_qty, as_of - txn_date AS age,
           sum(greatest(in_qty, 0)) AS inflow
    FROM ledger_to_date JOIN stock_qty USING (store_code, barcode, sal_barcode)
    WHERE stock_qty > 0
    GROUP BY ALL
),
layers AS (
    SELECT *, sum(inflow) OVER (PARTITION BY store_code, barcode, sal_barcode ORDER BY age) - inflow
                  AS newer,
           least(inflow, greatest(stock_qty - newer, 0)) AS taken
    FROM inflows
)
SELECT store_code, barcode, sal_barcode, stock_qty,
       sum(if(age <= 30, taken, 0))::DECIMAL(19, 4) AS qty_0_30,
       sum(if(age BETWEEN 31 AND 90, taken, 0))::DECIMAL(19, 4) AS qty_31_90,
       sum(if(age BETWEEN 91 AND 180, taken, 0))::DECIMAL(19, 4) AS qty_91_180,
       (stock_qty - sum(if(age <= 180, taken, 0)))::DECIMAL(19, 4) AS qty_over_180
FROM layers
GROUP BY store_code, barcode, sal_barcode, stock_qty
