-- Sales lines whose product key or customer id is NULL or unknown.
WITH f AS (
    SELECT s.*,
        s.sls_prd_key IS NULL OR NOT EXISTS (SELECT 1 FROM crm_prd_info p WHERE p.prd_key = s.sls_prd_key) AS missing_product,
        s.sls_cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id) AS missing_customer
    FROM crm_sales_details s
)
SELECT * FROM f WHERE missing_product OR missing_customer
