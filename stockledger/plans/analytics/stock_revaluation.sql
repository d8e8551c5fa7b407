-- uses: ledger_to_date, price_history
WITH costs AS (
    SELECT sal_barcode AS lot, valid_from, coalesce(valid_to, 'infinity') AS valid_to,
           cpu::DECIMAL(19, 4) AS cpu
    FROM price_history
),
months AS (
    SELECT store_code,
           unnest(generate_series(date_trunc('month', min(txn_date)), max(as_of),
                                  INTERVAL 1 MONTH))::DATE AS month
    FROM ledger_to_date
    GROUP BY store_code
),
balances AS (
    SELECT store_code, month, barcode, sal_barcode, sum(net)::DECIMAL(19, 4) AS balance
    FROM months JOIN ledger_to_date USING (store_code)
    WHERE txn_date <= last_day(month)
    GROUP BY ALL
),
closings AS (
    SELECT store_code, month, coalesce(sum(balance * cpu), 0) AS closing_value,
           count(*) FILTER (balance <> 0 AND cpu IS NULL) AS unpriced_keys
    FROM balances
    LEFT JOIN costs ON lot = sal_barcode AND last_day(month) BETWEEN valid_from AND valid_to
    GROUP BY ALL
),
movements AS (
    SELECT store_code, date_trunc('month', txn_date)::DATE AS month,
           sum(net::DECIMAL(19, 4) * cpu) AS moved
    FROM ledger_to_date
    JOIN costs ON lot = sal_barcode AND txn_date BETWEEN valid_from AND valid_to
    GROUP BY ALL
)
SELECT store_code, month,
       lag(closing_value, 1, 0) OVER (PARTITION BY store_code ORDER BY month) AS opening_value,
       coalesce(moved, 0) AS movement_value,
       closing_value - opening_value - movement_value AS revaluation, closing_value, unpriced_keys
FROM closings LEFT JOIN movements USING (store_code, month)
