-- Orders, units and share of all orders per number of lines in an order.
WITH o AS (
    SELECT sls_ord_num, COUNT(*) AS order_lines, SUM(sls_quantity) AS order_units
    FROM crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
)
SELECT order_lines AS lines, COUNT(*) AS orders,
    CAST(COUNT(*) AS DOUBLE) / SUM(COUNT(*)) OVER () AS order_share,
    CAST(SUM(order_units) AS BIGINT) AS units
FROM o GROUP BY order_lines
