-- Revenue per order month and product line, beside the month's revenue and the line's share of it.
WITH s AS (
    SELECT strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS d, p.prd_line, s.sls_sales
    FROM crm_sales_details s JOIN crm_prd_info p ON s.sls_prd_key = p.prd_key
    WHERE s.sls_order_dt IS NOT NULL
), g AS (
    SELECT CAST(year(d) AS INTEGER) AS order_year, CAST(month(d) AS INTEGER) AS order_month,
        prd_line AS product_line, CAST(SUM(sls_sales) AS BIGINT) AS revenue
    FROM s GROUP BY 1, 2, 3
)
SELECT order_year, order_month, product_line, revenue,
    CAST(SUM(revenue) OVER (PARTITION BY order_year, order_month) AS BIGINT) AS month_revenue,
    CASE WHEN SUM(revenue) OVER (PARTITION BY order_year, order_month) <> 0
        THEN revenue / SUM(revenue) OVER (PARTITION BY order_year, order_month) END AS revenue_share
FROM g
