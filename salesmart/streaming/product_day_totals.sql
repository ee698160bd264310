-- Sales per order date and product, from all lines.
SELECT
    strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS sales_date,
    sls_prd_key AS product_key,
    COUNT(*) AS lines,
    CAST(SUM(sls_quantity) AS BIGINT) AS quantity,
    CAST(SUM(sls_sales) AS BIGINT) AS revenue
FROM crm_sales_details
GROUP BY 1, 2
