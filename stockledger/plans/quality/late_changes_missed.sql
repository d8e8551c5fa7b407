-- uses: source_lines, refresh_incremental
SELECT table_name, doc_no, txn_date, store_code, barcode, sal_barcode, qty, status,
       count(entered_at) AS source_lines, count(*) - count(entered_at) AS warehouse_lines
FROM (
    SELECT * FROM source_lines
    WHERE entered_at <= TIMESTAMP '2025-06-30 23:00:00'
      AND coalesce(removed_at > TIMESTAMP '2025-06-30 23:00:00', true)
    UNION ALL BY NAME
    SELECT * FROM refresh_incremental
)
GROUP BY ALL
HAVING source_lines <> warehouse_lines
