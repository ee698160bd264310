-- Daily sales totals: one row per order date (NULL dates form one row).
SELECT
    strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS sales_date,
    COUNT(DISTINCT sls_ord_num) AS orders_count,
    COUNT(*) AS items_sold,
    CAST(SUM(sls_quantity) AS BIGINT) AS total_quantity,
    CAST(SUM(sls_sales) AS BIGINT) AS total_revenue,
    CASE WHEN COUNT(sls_price) > 0 THEN CAST(CAST(
        sign(SUM(sls_price)) * ((2 * abs(SUM(sls_price)) * 100 + COUNT(sls_price)) // (2 * COUNT(sls_price)))
    AS DOUBLE) / 100 AS DECIMAL(38, 2)) END AS avg_price_per_item
FROM crm_sales_details
GROUP BY 1
