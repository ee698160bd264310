-- Lifecycle state of every product version at midnight of 2025-01-01.
SELECT prd_id, prd_key, prd_start_dt, prd_end_dt,
    CASE WHEN prd_end_dt < TIMESTAMP '2025-01-01 00:00:00' THEN 'Discontinued'
         WHEN prd_start_dt > TIMESTAMP '2025-01-01 00:00:00' THEN 'Not Started'
         ELSE 'Active' END AS product_status
FROM crm_prd_info
