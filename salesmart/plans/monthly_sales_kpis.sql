-- Monthly KPIs beside the previous month that has sales (NULL-date row last).
WITH dated AS (
    SELECT *, strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS d
    FROM crm_sales_details
),
m AS (
    SELECT
        CAST(year(d) AS INTEGER) AS year,
        CAST(month(d) AS INTEGER) AS month,
        COUNT(DISTINCT sls_ord_num) AS total_orders,
        COUNT(DISTINCT sls_cust_id) AS unique_customers,
        CAST(SUM(sls_quantity) AS BIGINT) AS total_items_sold,
        CAST(SUM(sls_sales) AS BIGINT) AS total_revenue,
        SUM(sls_price) AS p,
        COUNT(sls_price) AS n
    FROM dated
    GROUP BY 1, 2
)
SELECT
    year,
    month,
    rpad(monthname(make_date(2000, month, 1)), 9, ' ') AS month_name,
    total_orders,
    unique_customers,
    total_items_sold,
    total_revenue,
    CASE WHEN n > 0 THEN CAST(CAST(sign(p) * ((2 * abs(p) * 100 + n) // (2 * n)) AS DOUBLE) / 100 AS DECIMAL(38, 2)) END
        AS avg_item_price,
    CAST(CASE WHEN total_orders > 0 THEN total_revenue // total_orders END AS DECIMAL(38, 2)) AS avg_order_value,
    unique_customers AS new_customers_this_month,
    LAG(total_orders) OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST) AS prev_month_orders,
    LAG(total_revenue) OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST) AS prev_month_revenue
FROM m
