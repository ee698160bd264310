-- Recency (days to 2025-01-01), frequency and monetary value per buying customer.
WITH p AS (
    SELECT sls_cust_id AS cst_id,
        MAX(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE) AS last_order_date,
        COUNT(DISTINCT sls_ord_num) AS frequency,
        CAST(SUM(sls_sales) AS BIGINT) AS monetary,
        COUNT(*) AS lines
    FROM crm_sales_details WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id
)
SELECT cst_id, last_order_date, CAST(DATE '2025-01-01' - last_order_date AS INTEGER) AS recency_days, frequency, monetary, lines
FROM p
