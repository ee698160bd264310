-- The 20 customers with most revenue and their share of all revenue.
WITH t AS (SELECT SUM(sls_sales) AS total FROM crm_sales_details),
r AS (
    SELECT sls_cust_id AS cst_id, CAST(SUM(sls_sales) AS BIGINT) AS revenue
    FROM crm_sales_details WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id HAVING SUM(sls_sales) IS NOT NULL
),
k AS (
    SELECT CAST(row_number() OVER (ORDER BY revenue DESC, cst_id) AS INTEGER) AS revenue_rank, cst_id, revenue,
        revenue / (SELECT total FROM t) AS revenue_share
    FROM r
)
SELECT *, SUM(revenue_share) OVER (ORDER BY revenue_rank ROWS UNBOUNDED PRECEDING) AS cumulative_share
FROM k WHERE revenue_rank <= 20
