-- Rows and revenue of every table and view of a warehouse built from the extracts.
WITH customers AS (
    SELECT * FROM crm_cust_info
    WHERE greatest(coalesce(length(cst_key), 0), coalesce(length(cst_firstname), 0), coalesce(length(cst_lastname), 0),
        coalesce(length(cst_marital_status), 0), coalesce(length(cst_gndr), 0)) <= 50
),
products AS (
    SELECT * FROM crm_prd_info
    WHERE greatest(coalesce(length(prd_key), 0), coalesce(length(prd_nm), 0), coalesce(length(prd_line), 0)) <= 50
),
sales AS (
    SELECT *, strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS d FROM crm_sales_details
    WHERE greatest(coalesce(length(sls_ord_num), 0), coalesce(length(sls_prd_key), 0)) <= 50
),
births AS (SELECT * FROM erp_cust_az12 WHERE greatest(coalesce(length(cid), 0), coalesce(length(gen), 0)) <= 50),
taxonomy AS (
    SELECT * FROM erp_px_cat_g1v2
    WHERE greatest(coalesce(length(id), 0), coalesce(length(cat), 0), coalesce(length(subcat), 0), coalesce(length(maintenance), 0)) <= 50
),
countries AS (SELECT * FROM erp_loc_a101 WHERE greatest(coalesce(length(cid), 0), coalesce(length(cntry), 0)) <= 50),
dashboard AS (
    SELECT SUM(sls_sales) AS revenue
    FROM customers LEFT JOIN births ON cst_key = cid LEFT JOIN sales ON cst_id = sls_cust_id LEFT JOIN products ON sls_prd_key = prd_key
    GROUP BY cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date, bdate
),
segments AS (
    SELECT SUM(sls_sales) AS revenue
    FROM customers LEFT JOIN births ON cst_key = cid LEFT JOIN sales ON cst_id = sls_cust_id
    GROUP BY cst_id, cst_key, cst_firstname, cst_lastname, cst_gndr, bdate
),
performance AS (
    SELECT SUM(sls_sales) AS revenue
    FROM products LEFT JOIN sales ON prd_key = sls_prd_key LEFT JOIN taxonomy ON prd_line = cat
    GROUP BY prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt, cat, subcat, maintenance
),
seasons AS (
    SELECT SUM(sls_sales) AS revenue
    FROM sales JOIN products ON prd_key = sls_prd_key LEFT JOIN taxonomy ON prd_line = cat LEFT JOIN customers ON cst_id = sls_cust_id
    GROUP BY year(d), month(d), dayofweek(d), prd_line, cat, subcat
),
categories AS (
    SELECT SUM(sls_sales) AS revenue
    FROM products LEFT JOIN sales ON prd_key = sls_prd_key LEFT JOIN taxonomy ON prd_line = cat
    GROUP BY prd_line, cat, subcat
),
top AS (
    SELECT prd_key, SUM(sls_sales) AS revenue FROM products JOIN sales ON prd_key = sls_prd_key
    GROUP BY prd_key, prd_nm, prd_line, prd_cost
    ORDER BY revenue DESC NULLS FIRST, prd_key, prd_nm, prd_line, prd_cost LIMIT 10
),
days AS (SELECT SUM(sls_sales) AS revenue FROM sales GROUP BY d),
months AS (SELECT SUM(sls_sales) AS revenue FROM sales GROUP BY year(d), month(d)),
built AS (
    SELECT 'bronze' AS layer, 'crm_cust_info' AS object_name, COUNT(*) AS row_count, NULL AS revenue, true AS published FROM customers
    UNION ALL SELECT 'bronze', 'crm_prd_info', COUNT(*), NULL, true FROM products
    UNION ALL SELECT 'bronze', 'crm_sales_details', COUNT(*), SUM(sls_sales), true FROM sales
    UNION ALL SELECT 'bronze', 'erp_cust_az12', COUNT(*), NULL, true FROM births
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', COUNT(*), NULL, true FROM taxonomy
    UNION ALL SELECT 'bronze', 'erp_loc_a101', COUNT(*), NULL, true FROM countries
    UNION ALL SELECT 'analytics', 'customer_dashboard', COUNT(*), SUM(revenue), true FROM dashboard
    UNION ALL SELECT 'analytics', 'product_performance', COUNT(*), SUM(revenue), true FROM performance
    UNION ALL SELECT 'analytics', 'sales_time_analysis', COUNT(*), SUM(revenue), true FROM seasons
    UNION ALL SELECT 'analytics', 'daily_sales', COUNT(*), SUM(revenue), true FROM days
    UNION ALL SELECT 'analytics', 'top_products', COUNT(*), SUM(revenue), COUNT(DISTINCT prd_key) = COUNT(prd_key) FROM top
    UNION ALL SELECT 'analytics', 'customer_segments', COUNT(*), SUM(revenue), true FROM segments
    UNION ALL SELECT 'analytics', 'category_sales', COUNT(*), SUM(revenue), COUNT(*) > 0 FROM categories
    UNION ALL SELECT 'analytics', 'monthly_kpi', COUNT(*), SUM(revenue), true FROM months
)
SELECT layer, object_name, row_count, CAST(revenue AS BIGINT) AS revenue, published FROM built
