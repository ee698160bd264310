-- Rows of crm_prd_info whose text values all fit the declared 50 characters.
SELECT *
FROM crm_prd_info
WHERE NOT (
    coalesce(length(prd_key) > 50, false)
    OR coalesce(length(prd_nm) > 50, false)
    OR coalesce(length(prd_line) > 50, false)
)
