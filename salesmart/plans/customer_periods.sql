-- What was known of each customer in which period: the state on every date of a change, then repeated states removed.
WITH records AS (
    SELECT
        cst_id, coalesce(cst_create_date, DATE '0001-01-01') AS day,
        nullif(trim(cst_key), '') AS customer_key, nullif(trim(cst_firstname), '') AS first_name, nullif(trim(cst_lastname), '') AS last_name,
        nullif(trim(cst_gndr), '') AS gender, nullif(trim(cst_marital_status), '') AS marital_status
    FROM crm_cust_info WHERE cst_id IS NOT NULL
),
record AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY cst_id, day
        ORDER BY customer_key NULLS LAST, first_name NULLS LAST, last_name NULLS LAST, gender NULLS LAST, marital_status NULLS LAST
    ) = 1
),
country AS (
    SELECT cst_id, coalesce(since, DATE '0001-01-01') AS day, min(upper(trim(loc))) AS country_code
    FROM (SELECT DISTINCT cst_id, cst_key FROM crm_cust_info WHERE cst_id IS NOT NULL) k
    JOIN erp_cust_loc ON cst_key = cid
    WHERE trim(loc) <> ''
    GROUP BY ALL
),
dates AS (SELECT cst_id, day FROM record UNION SELECT cst_id, day FROM country),
states AS (
    SELECT d.cst_id, d.day, r.* EXCLUDE (cst_id, day), c.country_code
    FROM dates d
    ASOF JOIN record r ON d.cst_id = r.cst_id AND d.day >= r.day
    ASOF LEFT JOIN country c ON d.cst_id = c.cst_id AND d.day >= c.day
),
changes AS (
    SELECT * FROM states
    WINDOW w AS (PARTITION BY cst_id ORDER BY day)
    QUALIFY lag(day) OVER w IS NULL
        OR (customer_key, first_name, last_name, gender, marital_status, country_code)::VARCHAR IS DISTINCT FROM
            lag((customer_key, first_name, last_name, gender, marital_status, country_code)::VARCHAR) OVER w
)
SELECT
    cst_id AS customer_id,
    nullif(day, DATE '0001-01-01') AS valid_from,
    CAST(lead(day) OVER (PARTITION BY cst_id ORDER BY day) - 1 AS DATE) AS valid_to,
    customer_key, first_name, last_name, gender, marital_status, country_code
FROM changes
