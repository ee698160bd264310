-- Rows of erp_loc_a101 whose text values all fit the declared 50 characters.
SELECT *
FROM erp_loc_a101
WHERE NOT (
    coalesce(length(cid) > 50, false)
    OR coalesce(length(cntry) > 50, false)
)
