-- Sequences of two or three products, each bought on a later date, that at least 2 % of customers follow.
WITH v AS (
    SELECT DISTINCT sls_cust_id AS customer, sls_prd_key AS product, strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS day
    FROM crm_sales_details
    WHERE sls_cust_id IS NOT NULL AND sls_prd_key IS NOT NULL AND sls_order_dt IS NOT NULL
),
n AS (SELECT COUNT(DISTINCT customer) AS n FROM v),
one AS (SELECT product, COUNT(DISTINCT customer) AS k FROM v GROUP BY product HAVING k * 50 >= (SELECT n FROM n)),
w AS (SELECT * FROM v WHERE product IN (SELECT product FROM one)),
pair AS (
    SELECT a.customer, a.product AS p1, b.product AS p2, min(b.day) AS day
    FROM (SELECT customer, product, min(day) AS day FROM w GROUP BY ALL) a
    JOIN w b ON a.customer = b.customer AND b.day > a.day
    GROUP BY ALL
),
two AS (SELECT p1, p2, COUNT(*) AS k FROM pair GROUP BY ALL HAVING k * 50 >= (SELECT n FROM n)),
three AS (
    SELECT pair.p1, pair.p2, b.product AS p3, COUNT(*) AS k
    FROM pair
    JOIN two ON pair.p1 = two.p1 AND pair.p2 = two.p2
    JOIN (SELECT customer, product, max(day) AS day FROM w GROUP BY ALL) b ON pair.customer = b.customer AND b.day > pair.day
    GROUP BY ALL
    HAVING COUNT(*) * 50 >= (SELECT n FROM n)
)
SELECT p1 AS first_product, p2 AS second_product, NULL AS third_product, two.k AS customers, two.k / n AS support, two.k / one.k AS confidence
FROM two JOIN one ON p1 = product, n
UNION ALL
SELECT three.p1, three.p2, p3, three.k, three.k / n, three.k / two.k
FROM three JOIN two ON three.p1 = two.p1 AND three.p2 = two.p2, n
