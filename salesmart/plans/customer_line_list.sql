-- Distinct product lines each buying customer bought, as sorted text.
SELECT s.sls_cust_id AS cst_id, COUNT(DISTINCT p.prd_line) AS category_count,
    string_agg(DISTINCT p.prd_line, ', ' ORDER BY p.prd_line) AS all_categories
FROM crm_sales_details s LEFT JOIN crm_prd_info p ON s.sls_prd_key = p.prd_key
WHERE s.sls_cust_id IS NOT NULL
GROUP BY s.sls_cust_id
