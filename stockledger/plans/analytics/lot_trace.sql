-- uses: ledger_to_date, transfers_to_date
WITH RECURSIVE links AS (
    SELECT DISTINCT barcode, sal_barcode, delivery_from AS store_code, delivery_to
    FROM transfers_to_date WHERE NOT is_dispatch AND qty > 0
),
origins AS (
    SELECT DISTINCT store_code, barcode, sal_barcode
    FROM ledger_to_date WHERE source_type = 'PURCHASE' AND in_qty > 0
),
touched AS (
    FROM origins
    UNION SELECT store_code, barcode, sal_barcode FROM links
    UNION SELECT delivery_to, barcode, sal_barcode FROM links
),
-- No shortest path has as many links as there are stores.
walks AS (
    SELECT *, 0::BIGINT AS hops, store_code AS origin FROM origins
    UNION
    SELECT delivery_to, barcode, sal_barcode, hops + 1, origin
    FROM walks JOIN links USING (store_code, barcode, sal_barcode)
    WHERE hops < (SELECT count(DISTINCT store_code) FROM touched)
)
SELECT store_code, barcode, sal_barcode, min(hops) AS hops,
       first(origin ORDER BY hops, origin) AS origin_store
FROM touched LEFT JOIN walks USING (store_code, barcode, sal_barcode)
GROUP BY ALL
