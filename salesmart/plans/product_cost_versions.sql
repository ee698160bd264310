-- Product versions in order with the cost change from the previous version.
WITH d AS (SELECT DISTINCT * FROM crm_prd_info WHERE prd_key IS NOT NULL),
w AS (
    SELECT *,
        CAST(row_number() OVER v AS INTEGER) AS version_no,
        CAST(COUNT(*) OVER (PARTITION BY prd_key) AS INTEGER) AS versions,
        LAG(prd_cost) OVER v AS previous_cost
    FROM d
    WINDOW v AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS LAST, prd_id ASC NULLS LAST,
                 prd_cost ASC NULLS LAST, prd_end_dt ASC NULLS LAST, prd_nm ASC NULLS LAST, prd_line ASC NULLS LAST)
)
SELECT prd_key, version_no, versions, prd_id, prd_cost, prd_start_dt, prd_end_dt, previous_cost,
    prd_cost - previous_cost AS cost_change
FROM w
