-- Number of sales lines breaking each data rule.
WITH f AS (
    SELECT s.*,
        CASE WHEN sls_order_dt BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') END AS od,
        CASE WHEN sls_ship_dt BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') END AS sd,
        CASE WHEN sls_due_dt BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') END AS dd,
        EXISTS (SELECT 1 FROM crm_prd_info p WHERE p.prd_key = s.sls_prd_key) AS known_product,
        EXISTS (SELECT 1 FROM crm_cust_info c WHERE c.cst_id = s.sls_cust_id) AS known_customer
    FROM crm_sales_details s
),
c AS (
    SELECT
        count_if(sls_ord_num IS NULL) AS missing_order_number,
        count_if(sls_prd_key IS NULL) AS missing_product,
        count_if(sls_cust_id IS NULL) AS missing_customer,
        count_if(sls_order_dt IS NULL) AS missing_order_date,
        count_if((sls_order_dt IS NOT NULL AND od IS NULL) OR (sls_ship_dt IS NOT NULL AND sd IS NULL)
                 OR (sls_due_dt IS NOT NULL AND dd IS NULL)) AS invalid_date,
        count_if(od IS NOT NULL AND sd IS NOT NULL AND sd < od) AS ship_before_order,
        count_if(sls_sales IS NOT NULL AND sls_quantity IS NOT NULL AND sls_price IS NOT NULL
                 AND CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price) AS total_mismatch,
        count_if(sls_price IS NULL) AS missing_price,
        count_if(coalesce(sls_price <= 0, false)) AS non_positive_price,
        count_if(coalesce(sls_quantity <= 0, false)) AS non_positive_quantity,
        count_if(sls_prd_key IS NOT NULL AND NOT known_product) AS unknown_product,
        count_if(sls_cust_id IS NOT NULL AND NOT known_customer) AS unknown_customer
    FROM f
)
SELECT rule, CAST(violating_rows AS BIGINT) AS violating_rows
FROM c UNPIVOT (violating_rows FOR rule IN (
    missing_order_number, missing_product, missing_customer, missing_order_date, invalid_date,
    ship_before_order, total_mismatch, missing_price, non_positive_price, non_positive_quantity,
    unknown_product, unknown_customer))
