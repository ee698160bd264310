-- Product pairs found together in at least 50 order baskets.
WITH b AS (
    SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details
    WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL
)
SELECT x.sls_prd_key AS product_a, y.sls_prd_key AS product_b, COUNT(*) AS orders_together
FROM b x JOIN b y ON x.sls_ord_num = y.sls_ord_num AND x.sls_prd_key < y.sls_prd_key
GROUP BY 1, 2
HAVING COUNT(*) >= 50
