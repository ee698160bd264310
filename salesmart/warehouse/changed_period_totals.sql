-- Dates and months whose sales lines a merge of the later extract changes, with their new orders and revenue.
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
),
merged AS (
    SELECT b.*
FROM crm_sales_details b
WHERE NOT EXISTS (
    SELECT 1 FROM u WHERE u.sls_ord_num = b.sls_ord_num AND u.sls_prd_key = b.sls_prd_key
)
UNION ALL
SELECT * FROM u
),
removed AS (SELECT * FROM crm_sales_details EXCEPT ALL SELECT * FROM merged),
added AS (SELECT * FROM merged EXCEPT ALL SELECT * FROM crm_sales_details),
changed AS (
    SELECT strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS d, 1 AS removed, 0 AS added FROM removed
    UNION ALL
    SELECT strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE, 0, 1 FROM added
),
lines AS (SELECT strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS d, * FROM merged),
periods AS (
    SELECT 'daily_sales' AS view_name, d AS period_start, removed, added FROM changed
    UNION ALL
    SELECT 'monthly_kpi', date_trunc('month', d)::DATE, removed, added FROM changed
),
totals AS (
    SELECT 'daily_sales' AS view_name, d AS period_start, COUNT(DISTINCT sls_ord_num) AS orders, SUM(sls_sales) AS revenue
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT 'monthly_kpi', date_trunc('month', d)::DATE, COUNT(DISTINCT sls_ord_num), SUM(sls_sales) FROM lines GROUP BY ALL
)
SELECT
    p.view_name,
    p.period_start,
    CAST(SUM(p.removed) AS BIGINT) AS lines_removed,
    CAST(SUM(p.added) AS BIGINT) AS lines_added,
    ANY_VALUE(t.orders) AS orders,
    CAST(ANY_VALUE(t.revenue) AS BIGINT) AS revenue
FROM periods p
LEFT JOIN totals t ON t.view_name = p.view_name AND t.period_start IS NOT DISTINCT FROM p.period_start
GROUP BY p.view_name, p.period_start
