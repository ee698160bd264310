-- Age at 2025-01-01 with both age-band schemes, per customer and demographic row.
WITH a AS (
    SELECT c.cst_id, c.cst_key, d.bdate AS birth_date,
        CAST((20250101 - (year(d.bdate) * 10000 + month(d.bdate) * 100 + day(d.bdate))) // 10000 AS INTEGER) AS age
    FROM crm_cust_info c LEFT JOIN erp_cust_az12 d ON c.cst_key = d.cid
)
SELECT *,
    CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
         WHEN age < 55 THEN '45-54' ELSE '55+' END AS age_group_5,
    CASE WHEN age < 30 THEN '18-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' ELSE '50+' END AS age_group_4
FROM a
