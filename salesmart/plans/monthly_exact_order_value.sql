-- Monthly revenue per distinct order, exact and rounded to two places.
WITH g AS (
    SELECT CAST(year(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS INTEGER) AS order_year,
        CAST(month(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS INTEGER) AS order_month,
        COUNT(DISTINCT sls_ord_num) AS orders, CAST(SUM(sls_sales) AS BIGINT) AS revenue
    FROM crm_sales_details GROUP BY 1, 2
)
SELECT *, CASE WHEN orders > 0 THEN CAST(CAST(sign(revenue) * ((2 * abs(revenue) * 100 + orders) // (2 * orders)) AS DOUBLE) / 100
    AS DECIMAL(38, 2)) END AS avg_order_value
FROM g
