-- Median order value per month of each order's earliest order date.
WITH o AS (
    SELECT sls_ord_num, SUM(sls_sales) AS v, MIN(strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE) AS fd
    FROM crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
)
SELECT CAST(year(fd) AS INTEGER) AS order_year, CAST(month(fd) AS INTEGER) AS order_month,
    COUNT(*) AS orders, CAST(median(v) AS DOUBLE) AS median_order_value
FROM o WHERE v IS NOT NULL AND fd IS NOT NULL GROUP BY 1, 2
