-- Buyers per month and how many of them bought for the first time.
WITH d AS (
    SELECT sls_cust_id AS cst_id, strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS od
    FROM crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
a AS (SELECT CAST(year(od) AS INTEGER) AS order_year, CAST(month(od) AS INTEGER) AS order_month, COUNT(DISTINCT cst_id) AS active_customers FROM d GROUP BY 1, 2),
f AS (SELECT cst_id, MIN(od) AS fd FROM d GROUP BY cst_id),
n AS (SELECT CAST(year(fd) AS INTEGER) AS order_year, CAST(month(fd) AS INTEGER) AS order_month, COUNT(*) AS new_customers FROM f GROUP BY 1, 2)
SELECT a.order_year, a.order_month, a.active_customers, coalesce(n.new_customers, 0) AS new_customers
FROM a LEFT JOIN n USING (order_year, order_month)
