-- Association rules between products co-bought in at least 50 orders.
WITH b AS (
    SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
),
n AS (SELECT COUNT(DISTINCT sls_ord_num) AS total FROM crm_sales_details WHERE sls_ord_num IS NOT NULL),
s AS (SELECT sls_prd_key AS item, COUNT(*) AS orders FROM b GROUP BY 1),
p AS (
    SELECT x.sls_prd_key AS antecedent, y.sls_prd_key AS consequent, COUNT(*) AS orders_together
    FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.sls_prd_key <> y.sls_prd_key
    GROUP BY 1, 2
    HAVING COUNT(*) >= 50
)
SELECT p.antecedent, p.consequent, p.orders_together,
    p.orders_together / n.total AS support,
    p.orders_together / sa.orders AS confidence,
    p.orders_together / sa.orders * n.total / sc.orders AS lift
FROM p CROSS JOIN n
JOIN s sa ON sa.item = p.antecedent
JOIN s sc ON sc.item = p.consequent
