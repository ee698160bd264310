-- Fast, slow and unshipped lines and mean fulfilment days per order month.
WITH d AS (
    SELECT strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS od,
        strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d')::DATE AS sd,
        strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d')::DATE AS dd
    FROM crm_sales_details
),
g AS (
    SELECT CAST(year(od) AS INTEGER) AS order_year, CAST(month(od) AS INTEGER) AS order_month,
        COUNT(*) AS lines,
        count_if(coalesce(sd - od <= 2, false)) AS fast_lines,
        count_if(coalesce(sd - od > 5, false)) AS slow_lines,
        count_if(sd IS NULL) AS unshipped_lines,
        SUM(sd - od) AS a, COUNT(sd - od) AS an,
        SUM(dd - sd) AS b, COUNT(dd - sd) AS bn
    FROM d GROUP BY 1, 2
)
SELECT order_year, order_month, lines, fast_lines, slow_lines, unshipped_lines,
    CASE WHEN an > 0 THEN CAST(CAST(sign(a) * ((2 * abs(a) * 10 + an) // (2 * an)) AS DOUBLE) / 10 AS DECIMAL(38, 1)) END AS avg_days_to_ship,
    CASE WHEN bn > 0 THEN CAST(CAST(sign(b) * ((2 * abs(b) * 10 + bn) // (2 * bn)) AS DOUBLE) / 10 AS DECIMAL(38, 1)) END AS avg_days_until_due
FROM g
