-- uses: loaded_products
WITH RECURSIVE codes AS (
    SELECT barcode, 'shelf ' || user_barcode AS code FROM loaded_products WHERE user_barcode <> ''
    UNION
    SELECT barcode, 'lot ' || sal_barcode
    FROM erp_product_stock SEMI JOIN loaded_products USING (barcode) WHERE removed_at IS NULL
),
links AS (
    SELECT DISTINCT one.barcode AS member, other.barcode AS neighbour
    FROM codes one JOIN codes other USING (code)
),
reachable AS (
    SELECT barcode, barcode AS member FROM loaded_products
    UNION
    SELECT barcode, neighbour FROM reachable JOIN links USING (member)
)
SELECT barcode, min(member) AS group_barcode, count(*) AS group_size FROM reachable GROUP BY barcode
