-- Sales per weekday of the order date, Sunday as 0.
WITH d AS (SELECT *, CAST(dayofweek(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')) AS INTEGER) AS day_of_week FROM crm_sales_details)
SELECT day_of_week,
    CASE day_of_week WHEN 0 THEN 'Sunday' WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday'
        WHEN 4 THEN 'Thursday' WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' END AS day_name,
    COUNT(*) AS lines, COUNT(DISTINCT sls_ord_num) AS orders, CAST(SUM(sls_sales) AS BIGINT) AS total_revenue
FROM d GROUP BY 1
