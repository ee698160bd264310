-- Sales per product line, repeated for each taxonomy row of the line.
SELECT
    p.prd_line AS category,
    c.cat AS erp_category,
    c.subcat AS subcategory,
    COUNT(DISTINCT p.prd_id) AS products_count,
    COUNT(DISTINCT s.sls_ord_num) AS orders_count,
    CAST(SUM(s.sls_quantity) AS BIGINT) AS total_quantity_sold,
    CAST(SUM(s.sls_sales) AS BIGINT) AS total_revenue,
    CASE WHEN COUNT(s.sls_price) > 0 THEN CAST(CAST(
        sign(SUM(s.sls_price)) * ((2 * abs(SUM(s.sls_price)) * 100 + COUNT(s.sls_price)) // (2 * COUNT(s.sls_price)))
    AS DOUBLE) / 100 AS DECIMAL(38, 2)) END AS avg_price,
    CAST(CASE WHEN COUNT(DISTINCT s.sls_ord_num) > 0 THEN SUM(s.sls_sales) // COUNT(DISTINCT s.sls_ord_num) END
        AS DECIMAL(38, 2)) AS avg_order_value
FROM crm_prd_info p
LEFT JOIN crm_sales_details s ON p.prd_key = s.sls_prd_key
LEFT JOIN erp_px_cat_g1v2 c ON p.prd_line = c.cat
GROUP BY p.prd_line, c.cat, c.subcat
