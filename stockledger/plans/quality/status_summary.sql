-- uses: load_fact_lines, posted_lines
SELECT table_name, upper(trim(status, ' ')) AS status, count(*) FILTER (NOT posted) AS line_count,
       sum(qty) FILTER (NOT posted)::DECIMAL(19, 4) AS qty_total, bool_or(posted) AS moves_stock
FROM (SELECT *, false AS posted FROM load_fact_lines UNION ALL SELECT *, true FROM posted_lines)
WHERE table_name NOT IN ('sale', 'inv_tracking_summary')
GROUP BY ALL
