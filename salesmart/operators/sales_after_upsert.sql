-- The sales table after merging the valid lines of the later extract on (order, product).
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
u AS (
    SELECT DISTINCT
        sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price
    FROM v
    WHERE sls_ord_num IS NOT NULL
      AND sls_prd_key IS NOT NULL
      AND sls_order_dt IS NOT NULL AND order_ok
      AND (sls_ship_dt IS NULL OR ship_ok)
      AND (sls_due_dt IS NULL OR due_ok)
      AND NOT coalesce(sls_quantity < 0, false)
)
SELECT b.*
FROM crm_sales_details b
WHERE NOT EXISTS (
    SELECT 1 FROM u WHERE u.sls_ord_num = b.sls_ord_num AND u.sls_prd_key = b.sls_prd_key
)
UNION ALL
SELECT * FROM u
