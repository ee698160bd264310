-- Buyers whose last order date lies more than 365 days before 2025-01-01, with lifetime orders and spend.
WITH p AS (
    SELECT sls_cust_id AS cst_id,
        MAX(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE) AS last_order_date,
        COUNT(DISTINCT sls_ord_num) AS orders,
        CAST(SUM(sls_sales) AS BIGINT) AS lifetime_revenue
    FROM crm_sales_details WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
)
SELECT cst_id, last_order_date, CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS days_since_last_order,
    orders, lifetime_revenue
FROM p WHERE DATE '2025-01-01' - last_order_date > 365
