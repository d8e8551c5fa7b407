-- uses: source_lines
SELECT * EXCLUDE (entered_at, removed_at, complete)
FROM source_lines
WHERE removed_at IS NULL AND txn_date >= DATE '2025-05-31'
