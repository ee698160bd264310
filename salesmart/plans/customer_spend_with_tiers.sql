-- Total spend per customer id with both spend-tier schemes.
WITH ids AS (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL),
s AS (SELECT sls_cust_id, CAST(SUM(sls_sales) AS BIGINT) AS total_spent FROM crm_sales_details GROUP BY sls_cust_id),
j AS (SELECT ids.cst_id, s.total_spent FROM ids LEFT JOIN s ON ids.cst_id = s.sls_cust_id)
SELECT cst_id, total_spent,
    CASE WHEN total_spent > 100000 THEN 'VIP' WHEN total_spent > 50000 THEN 'Premium'
         WHEN total_spent > 20000 THEN 'Regular' ELSE 'Standard' END AS tier_strict,
    CASE WHEN total_spent >= 100000 THEN 'VIP' WHEN total_spent >= 50000 THEN 'Premium'
         WHEN total_spent >= 20000 THEN 'Regular' WHEN total_spent >= 5000 THEN 'Standard' ELSE 'New/Low' END AS tier_inclusive
FROM j
