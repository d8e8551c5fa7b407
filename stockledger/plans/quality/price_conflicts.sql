SELECT sal_barcode, count(*) AS row_count, count(DISTINCT barcode) AS barcode_count,
       min(sal_cpu) AS lowest_cpu, min(sal_price) AS lowest_mrp, cpu, mrp,
       bool_and(sal_cpu IS DISTINCT FROM cpu OR sal_price IS DISTINCT FROM mrp) AS mixes_rows
FROM (
    SELECT *, max(sal_cpu) OVER lot AS cpu, max(sal_price) OVER lot AS mrp
    FROM erp_product_stock
    WHERE removed_at IS NULL AND sal_barcode IS NOT NULL
    WINDOW lot AS (PARTITION BY sal_barcode)
)
GROUP BY sal_barcode, cpu, mrp
HAVING count(DISTINCT (barcode, sal_cpu, sal_price)) > 1
