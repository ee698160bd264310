-- For each sold product key, the known customer with the most units.
WITH u AS (
    SELECT s.sls_prd_key, c.cst_id, c.cst_firstname, c.cst_lastname, SUM(s.sls_quantity) AS units
    FROM crm_sales_details s
    JOIN crm_cust_info c ON s.sls_cust_id = c.cst_id
    WHERE s.sls_prd_key IS NOT NULL
    GROUP BY s.sls_prd_key, c.cst_id, c.cst_firstname, c.cst_lastname
),
r AS (
    SELECT *, row_number() OVER (
        PARTITION BY sls_prd_key
        ORDER BY units DESC NULLS FIRST, cst_id ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST
    ) AS rn
    FROM u
)
SELECT sls_prd_key AS prd_key, cst_id, cst_firstname || ' ' || cst_lastname AS top_customer, CAST(units AS BIGINT) AS units
FROM r
WHERE rn = 1
