-- The product line each buying customer bought most often.
WITH j AS (
    SELECT s.sls_cust_id, p.prd_line
    FROM crm_sales_details s LEFT JOIN crm_prd_info p ON s.sls_prd_key = p.prd_key
    WHERE s.sls_cust_id IS NOT NULL
)
SELECT sls_cust_id AS cst_id, COUNT(prd_line) AS line_rows, mode(prd_line ORDER BY prd_line) AS favorite_category
FROM j GROUP BY sls_cust_id
