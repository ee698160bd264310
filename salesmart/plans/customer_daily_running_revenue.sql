-- Revenue per customer and order day with the running total.
WITH d AS (
    SELECT sls_cust_id AS cst_id, strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS order_date,
        COUNT(*) AS day_lines, CAST(SUM(sls_sales) AS BIGINT) AS day_revenue
    FROM crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
    GROUP BY 1, 2
)
SELECT *, CAST(SUM(day_revenue) OVER (PARTITION BY cst_id ORDER BY order_date ROWS UNBOUNDED PRECEDING) AS BIGINT)
    AS cumulative_revenue
FROM d
