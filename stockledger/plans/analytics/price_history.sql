-- A lot's state can change only on the day of an entry or removal, or on the day after.
WITH days AS (
    SELECT DISTINCT sal_barcode, moment::DATE + later AS day
    FROM (SELECT sal_barcode, unnest([entered_at, removed_at]) AS moment FROM erp_product_stock),
         (VALUES (0), (1)) AS offsets(later)
    WHERE sal_barcode IS NOT NULL AND moment IS NOT NULL
),
states AS (
    SELECT days.sal_barcode, day, max(barcode) AS barcode, max(sal_cpu) AS cpu,
           max(sal_price) AS mrp
    FROM days
    LEFT JOIN erp_product_stock listed
      ON listed.sal_barcode = days.sal_barcode AND entered_at <= day + INTERVAL 23 HOUR
     AND coalesce(removed_at, 'infinity') > day + INTERVAL 23 HOUR
    GROUP BY ALL
),
changes AS (
    SELECT * FROM states
    QUALIFY (barcode, cpu, mrp) IS DISTINCT FROM
            lag((barcode, cpu, mrp)) OVER (PARTITION BY sal_barcode ORDER BY day)
)
SELECT sal_barcode, day AS valid_from,
       lead(day) OVER (PARTITION BY sal_barcode ORDER BY day) - 1 AS valid_to, barcode, cpu, mrp
FROM changes
QUALIFY barcode IS NOT NULL
