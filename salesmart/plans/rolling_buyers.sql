-- Different customers in the last day, week, month and year up to each sales date.
WITH days AS (
    SELECT DISTINCT strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS d, sls_cust_id AS customer
    FROM crm_sales_details
    WHERE sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL
),
dates AS (SELECT DISTINCT d FROM days)
SELECT
    dates.d AS sales_date,
    COUNT(DISTINCT customer) FILTER (days.d = dates.d) AS buyers_1d,
    COUNT(DISTINCT customer) FILTER (days.d > dates.d - 7) AS buyers_7d,
    COUNT(DISTINCT customer) FILTER (days.d > dates.d - 30) AS buyers_30d,
    COUNT(DISTINCT customer) AS buyers_365d
FROM dates
JOIN days ON days.d <= dates.d AND days.d > dates.d - 365
GROUP BY dates.d
