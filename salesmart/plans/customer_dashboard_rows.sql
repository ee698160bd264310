-- Customer dashboard: demographics, spend, tier and line preference (as of 2025-01-01).
WITH j AS (
    SELECT c.*, d.bdate, s.sls_ord_num, s.sls_prd_key, s.sls_quantity, s.sls_sales, s.sls_order_dt, p.prd_line
    FROM crm_cust_info c
    LEFT JOIN erp_cust_az12 d ON c.cst_key = d.cid
    LEFT JOIN crm_sales_details s ON c.cst_id = s.sls_cust_id
    LEFT JOIN crm_prd_info p ON s.sls_prd_key = p.prd_key
),
g AS (
    SELECT
        cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, bdate,
        COUNT(DISTINCT sls_ord_num) AS total_orders,
        COUNT(sls_prd_key) AS total_items_purchased,
        CAST(SUM(sls_quantity) AS BIGINT) AS total_quantity,
        CAST(SUM(sls_sales) AS BIGINT) AS total_spent,
        SUM(sls_sales) AS p,
        COUNT(sls_sales) AS n,
        MAX(sls_order_dt) AS last_order_date,
        mode(prd_line ORDER BY prd_line) AS favorite_category,
        string_agg(DISTINCT prd_line, ', ' ORDER BY prd_line) AS all_categories
    FROM j
    GROUP BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, bdate
),
a AS (
    SELECT *, CAST((20250101 - (year(bdate) * 10000 + month(bdate) * 100 + day(bdate))) // 10000 AS INTEGER) AS age
    FROM g
)
SELECT
    cst_id,
    cst_key,
    cst_firstname || ' ' || cst_lastname AS full_name,
    cst_gndr AS gender,
    cst_marital_status AS marital_status,
    cst_create_date AS registration_date,
    bdate AS birth_date,
    age,
    CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
         WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group,
    total_orders,
    total_items_purchased,
    total_quantity,
    total_spent,
    CASE WHEN n > 0 THEN CAST(CAST(sign(p) * ((2 * abs(p) * 100 + n) // (2 * n)) AS DOUBLE) / 100 AS DECIMAL(38, 2)) END
        AS avg_order_value,
    last_order_date,
    CASE WHEN total_spent > 100000 THEN 'VIP' WHEN total_spent > 50000 THEN 'Premium'
         WHEN total_spent > 20000 THEN 'Regular' ELSE 'Standard' END AS customer_segment,
    favorite_category,
    all_categories
FROM a
