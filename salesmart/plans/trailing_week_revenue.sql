-- Daily revenue with its trailing seven-calendar-day average.
WITH d AS (
    SELECT strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS sales_date, CAST(coalesce(SUM(sls_sales), 0) AS BIGINT) AS day_revenue
    FROM crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1
),
w AS (
    SELECT *, SUM(day_revenue) OVER (ORDER BY sales_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS s7 FROM d
)
SELECT sales_date, day_revenue,
    CAST(CAST(sign(s7) * ((2 * abs(s7) * 100 + 7) // 14) AS DOUBLE) / 100 AS DECIMAL(38, 2)) AS avg_7d
FROM w
