-- Rows of erp_cust_az12 whose text values all fit the declared 50 characters.
SELECT *
FROM erp_cust_az12
WHERE NOT (
    coalesce(length(cid) > 50, false)
    OR coalesce(length(gen) > 50, false)
)
