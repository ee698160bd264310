-- Distinct order days and the mean gap between them for repeat buyers.
WITH d AS (
    SELECT sls_cust_id AS cst_id, strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS od
    FROM crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
g AS (SELECT cst_id, MIN(od) AS first_order_date, MAX(od) AS last_order_date, COUNT(DISTINCT od) AS order_days FROM d GROUP BY cst_id),
r AS (SELECT *, last_order_date - first_order_date AS num, order_days - 1 AS den FROM g WHERE order_days >= 2)
SELECT cst_id, first_order_date, last_order_date, order_days,
    CAST(CAST(sign(num) * ((2 * abs(num) * 100 + den) // (2 * den)) AS DOUBLE) / 100 AS DECIMAL(38, 2)) AS avg_days_between
FROM r
