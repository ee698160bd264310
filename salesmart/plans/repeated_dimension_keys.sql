-- Key values that repeat in the dimension and lookup tables.
WITH keys AS (
    SELECT 'crm_cust_info' AS table_name, 'cst_id' AS key_column, CAST(cst_id AS VARCHAR) AS key_value,
           md5(CAST(ROW(cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date) AS VARCHAR)) AS r
    FROM crm_cust_info WHERE cst_id IS NOT NULL
    UNION ALL
    SELECT 'crm_prd_info', 'prd_id', CAST(prd_id AS VARCHAR),
           md5(CAST(ROW(prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt) AS VARCHAR))
    FROM crm_prd_info WHERE prd_id IS NOT NULL
    UNION ALL
    SELECT 'crm_prd_info', 'prd_key', prd_key,
           md5(CAST(ROW(prd_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt) AS VARCHAR))
    FROM crm_prd_info WHERE prd_key IS NOT NULL
    UNION ALL
    SELECT 'erp_cust_az12', 'cid', cid, md5(CAST(ROW(cid, bdate, gen) AS VARCHAR))
    FROM erp_cust_az12 WHERE cid IS NOT NULL
    UNION ALL
    SELECT 'erp_px_cat_g1v2', 'id', id, md5(CAST(ROW(id, cat, subcat, maintenance) AS VARCHAR))
    FROM erp_px_cat_g1v2 WHERE id IS NOT NULL
    UNION ALL
    SELECT 'erp_loc_a101', 'cid', cid, md5(CAST(ROW(cid, cntry) AS VARCHAR))
    FROM erp_loc_a101 WHERE cid IS NOT NULL
)
SELECT table_name, key_column, key_value, COUNT(*) AS row_count, COUNT(DISTINCT r) AS distinct_rows
FROM keys
GROUP BY table_name, key_column, key_value
HAVING COUNT(*) > 1
