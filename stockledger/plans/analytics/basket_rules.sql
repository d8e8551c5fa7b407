-- uses: sale_lines
WITH RECURSIVE items AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY store_code, txn_date, doc_no) AS basket, barcode
    FROM sale_lines
    WHERE qty > 0
),
held AS (
    SELECT basket, [barcode] AS members FROM items QUALIFY count(*) OVER (PARTITION BY barcode) >= 5
    UNION ALL
    SELECT basket, list_append(members, barcode)
    FROM held JOIN items USING (basket)
    WHERE barcode > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, barcode) >= 5
),
sets AS MATERIALIZED (SELECT members, count(*) AS n FROM held GROUP BY members),
rules AS (
    SELECT members[:place - 1] || members[place + 1:] AS antecedent, members[place] AS consequent, n
    FROM (SELECT *, generate_subscripts(members, 1) AS place FROM sets WHERE len(members) > 1)
)
SELECT antecedent, consequent, rules.n AS basket_count, others.n AS antecedent_count,
       rules.n / others.n AS confidence,
       confidence / (alone.n / (SELECT max(basket) FROM items)) AS lift
FROM rules
JOIN sets others ON others.members = antecedent
JOIN sets alone ON alone.members = [consequent]
