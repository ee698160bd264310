-- Calendar year-over-year revenue change per product line and month.
WITH m AS (
    SELECT p.prd_line AS product_line,
        CAST(year(strptime(CAST(s.sls_order_dt AS VARCHAR), '%Y%m%d')) AS INTEGER) AS order_year,
        CAST(month(strptime(CAST(s.sls_order_dt AS VARCHAR), '%Y%m%d')) AS INTEGER) AS order_month,
        CAST(SUM(s.sls_sales) AS BIGINT) AS revenue
    FROM crm_sales_details s JOIN crm_prd_info p ON s.sls_prd_key = p.prd_key
    WHERE s.sls_order_dt IS NOT NULL
    GROUP BY 1, 2, 3
),
j AS (
    SELECT m.*, q.revenue AS prev_year_revenue
    FROM m LEFT JOIN m q
      ON m.product_line IS NOT DISTINCT FROM q.product_line AND q.order_year = m.order_year - 1 AND q.order_month = m.order_month
),
r AS (SELECT *, 100 * (revenue - prev_year_revenue) AS num, prev_year_revenue AS den FROM j)
SELECT product_line, order_year, order_month, revenue, prev_year_revenue,
    CASE WHEN den <> 0 THEN CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) * 100 + abs(den)) // (2 * abs(den))) AS DOUBLE) / 100
        AS DECIMAL(38, 2)) END AS yoy_growth_pct
FROM r
