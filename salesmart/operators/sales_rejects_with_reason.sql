-- Lines of the later sales extract that cannot be loaded, with the first reason.
WITH v AS (
    SELECT *,
        sls_order_dt BETWEEN 10000101 AND 99991231
            AND try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') IS NOT NULL AS order_ok,
        sls_ship_dt BETWEEN 10000101 AND 99991231
            AND try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') IS NOT NULL AS ship_ok,
        sls_due_dt BETWEEN 10000101 AND 99991231
            AND try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') IS NOT NULL AS due_ok
    FROM crm_sales_details_update
),
r AS (
    SELECT
        sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
        CASE
            WHEN sls_ord_num IS NULL THEN 'missing_order_number'
            WHEN sls_prd_key IS NULL THEN 'missing_product'
            WHEN sls_order_dt IS NULL OR NOT order_ok THEN 'invalid_order_date'
            WHEN sls_ship_dt IS NOT NULL AND NOT ship_ok THEN 'invalid_ship_date'
            WHEN sls_due_dt IS NOT NULL AND NOT due_ok THEN 'invalid_due_date'
            WHEN sls_quantity < 0 THEN 'negative_quantity'
        END AS reject_reason
    FROM v
)
SELECT * FROM r WHERE reject_reason IS NOT NULL
