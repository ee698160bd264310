-- Product rows, taxonomy rows and subcategories per product line.
WITH l AS (SELECT prd_line, COUNT(*) AS product_rows FROM crm_prd_info GROUP BY prd_line),
t AS (SELECT cat, COUNT(*) AS taxonomy_rows, COUNT(DISTINCT subcat) AS distinct_subcategories FROM erp_px_cat_g1v2 GROUP BY cat)
SELECT l.prd_line, l.product_rows,
       coalesce(t.taxonomy_rows, 0) AS taxonomy_rows,
       coalesce(t.distinct_subcategories, 0) AS distinct_subcategories
FROM l LEFT JOIN t ON l.prd_line = t.cat
