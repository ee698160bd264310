-- Sales per calendar year and meteorological season of the order date.
WITH d AS (SELECT *, strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS od FROM crm_sales_details)
SELECT CAST(year(od) AS INTEGER) AS order_year,
    CASE WHEN month(od) IN (12, 1, 2) THEN 'Winter' WHEN month(od) IN (3, 4, 5) THEN 'Spring'
         WHEN month(od) IN (6, 7, 8) THEN 'Summer' WHEN month(od) IN (9, 10, 11) THEN 'Autumn' END AS season,
    COUNT(*) AS lines, COUNT(DISTINCT sls_ord_num) AS orders, CAST(SUM(sls_sales) AS BIGINT) AS total_revenue
FROM d GROUP BY 1, 2
