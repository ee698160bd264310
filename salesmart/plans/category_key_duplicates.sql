-- Product lines that occur in more than one category-sales row.
WITH rows AS (
    SELECT p.prd_line AS category, c.cat, c.subcat
    FROM crm_prd_info p
    LEFT JOIN crm_sales_details s ON p.prd_key = s.sls_prd_key
    LEFT JOIN erp_px_cat_g1v2 c ON p.prd_line = c.cat
    GROUP BY p.prd_line, c.cat, c.subcat
)
SELECT category, COUNT(*) AS row_count
FROM rows
WHERE category IS NOT NULL
GROUP BY category
HAVING COUNT(*) > 1
