-- Product rows whose key was never sold.
SELECT p.*
FROM crm_prd_info p
WHERE p.prd_key IS NULL OR NOT EXISTS (SELECT 1 FROM crm_sales_details s WHERE s.sls_prd_key = p.prd_key)
