-- Rows of crm_sales_details whose text values all fit the declared 50 characters.
SELECT *
FROM crm_sales_details
WHERE NOT (
    coalesce(length(sls_ord_num) > 50, false)
    OR coalesce(length(sls_prd_key) > 50, false)
)
