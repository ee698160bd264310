-- The ten (prd_key, prd_nm, prd_line, prd_cost) groups with the most revenue.
WITH g AS (
    SELECT
        p.prd_key, p.prd_nm, p.prd_line, p.prd_cost,
        COUNT(DISTINCT s.sls_ord_num) AS total_orders,
        CAST(SUM(s.sls_quantity) AS BIGINT) AS total_quantity_sold,
        CAST(SUM(s.sls_sales) AS BIGINT) AS total_revenue,
        SUM(s.sls_price) AS p,
        COUNT(s.sls_price) AS n
    FROM crm_prd_info p
    JOIN crm_sales_details s ON p.prd_key = s.sls_prd_key
    GROUP BY p.prd_key, p.prd_nm, p.prd_line, p.prd_cost
),
r AS (
    SELECT *, 100 * (p - prd_cost * n) AS num, prd_cost * n AS den FROM g
)
SELECT
    prd_key,
    prd_nm AS product_name,
    prd_line AS category,
    total_orders,
    total_quantity_sold,
    total_revenue,
    CAST(total_revenue - prd_cost * total_quantity_sold AS DECIMAL(38, 2)) AS total_profit,
    CASE WHEN den <> 0 THEN CAST(CAST(
        sign(num) * sign(den) * ((2 * abs(num) * 100 + abs(den)) // (2 * abs(den)))
    AS DOUBLE) / 100 AS DECIMAL(38, 2)) END AS margin_percent
FROM r
ORDER BY total_revenue DESC NULLS FIRST, prd_key, prd_nm, prd_line, prd_cost
LIMIT 10
