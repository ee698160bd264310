-- Lines, distinct orders and total spend per buying customer.
SELECT sls_cust_id AS cst_id, COUNT(*) AS lines, COUNT(DISTINCT sls_ord_num) AS orders,
    CAST(SUM(sls_sales) AS BIGINT) AS total_spent
FROM crm_sales_details
WHERE sls_cust_id IS NOT NULL
GROUP BY sls_cust_id
