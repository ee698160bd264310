-- Daily sales totals per product line over sales joined to every matching product row.
SELECT strptime(CAST(s.sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS sales_date, p.prd_line AS product_line,
    COUNT(*) AS lines, COUNT(DISTINCT s.sls_ord_num) AS orders,
    CAST(SUM(s.sls_quantity) AS BIGINT) AS total_quantity, CAST(SUM(s.sls_sales) AS BIGINT) AS total_revenue
FROM crm_sales_details s JOIN crm_prd_info p ON s.sls_prd_key = p.prd_key
GROUP BY 1, 2
