-- Customer rows whose id is on no sales line.
SELECT c.*
FROM crm_cust_info c
WHERE c.cst_id IS NULL OR NOT EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_cust_id = c.cst_id)
