-- Age band, spend and five-level spend tier per customer (as of 2025-01-01).
WITH g AS (
    SELECT
        c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_gndr, d.bdate,
        COUNT(DISTINCT s.sls_ord_num) AS total_orders,
        CAST(SUM(s.sls_sales) AS BIGINT) AS total_spent,
        MAX(strptime(CAST(s.sls_order_dt AS VARCHAR), '%Y%m%d')::DATE) AS last_purchase_date
    FROM crm_cust_info c
    LEFT JOIN erp_cust_az12 d ON c.cst_key = d.cid
    LEFT JOIN crm_sales_details s ON c.cst_id = s.sls_cust_id
    GROUP BY c.cst_id, c.cst_key, c.cst_firstname, c.cst_lastname, c.cst_gndr, d.bdate
),
a AS (
    SELECT *, (20250101 - (year(bdate) * 10000 + month(bdate) * 100 + day(bdate))) // 10000 AS age FROM g
)
SELECT
    cst_id,
    cst_key,
    cst_firstname || ' ' || cst_lastname AS customer_name,
    cst_gndr AS gender,
    CASE WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' ELSE '50+' END AS age_group,
    total_orders,
    total_spent,
    CASE
        WHEN total_spent >= 100000 THEN 'VIP'
        WHEN total_spent >= 50000 THEN 'Premium'
        WHEN total_spent >= 20000 THEN 'Regular'
        WHEN total_spent >= 5000 THEN 'Standard'
        ELSE 'New/Low'
    END AS spending_segment,
    last_purchase_date
FROM a
