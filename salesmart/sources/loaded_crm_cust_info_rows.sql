-- Rows of crm_cust_info whose text values all fit the declared 50 characters.
SELECT *
FROM crm_cust_info
WHERE NOT (
    coalesce(length(cst_key) > 50, false)
    OR coalesce(length(cst_firstname) > 50, false)
    OR coalesce(length(cst_lastname) > 50, false)
    OR coalesce(length(cst_marital_status) > 50, false)
    OR coalesce(length(cst_gndr) > 50, false)
)
