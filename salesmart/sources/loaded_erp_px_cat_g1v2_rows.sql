-- Rows of erp_px_cat_g1v2 whose text values all fit the declared 50 characters.
SELECT *
FROM erp_px_cat_g1v2
WHERE NOT (
    coalesce(length(id) > 50, false)
    OR coalesce(length(cat) > 50, false)
    OR coalesce(length(subcat) > 50, false)
    OR coalesce(length(maintenance) > 50, false)
)
