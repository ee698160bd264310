-- Lines shipped after their due date per product key.
WITH d AS (
    SELECT sls_prd_key,
        strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d')::DATE AS sd,
        strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d')::DATE AS dd
    FROM crm_sales_details WHERE sls_prd_key IS NOT NULL
),
g AS (
    SELECT sls_prd_key AS prd_key, COUNT(*) AS lines,
        count_if(sd IS NOT NULL AND dd IS NOT NULL) AS shipped_lines,
        count_if(sd IS NOT NULL AND dd IS NOT NULL AND sd > dd) AS late_lines
    FROM d GROUP BY 1
)
SELECT *, CASE WHEN shipped_lines > 0 THEN late_lines / shipped_lines END AS late_share FROM g
