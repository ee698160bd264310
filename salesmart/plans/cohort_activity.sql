-- Monthly activity of first-purchase-month cohorts.
WITH a AS (
    SELECT DISTINCT sls_cust_id AS cst_id, date_trunc('month', strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d'))::DATE AS month
    FROM crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
),
c AS (SELECT cst_id, MIN(month) AS cohort_month FROM a GROUP BY cst_id),
z AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
    CAST((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month) AS INTEGER) AS months_since,
    z.cohort_size, COUNT(*) AS active_customers
FROM a JOIN c USING (cst_id) JOIN z USING (cohort_month)
GROUP BY 1, 2, 3
