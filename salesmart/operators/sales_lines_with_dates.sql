-- Every sales line with real dates, calendar parts and shipping and due intervals.
WITH d AS (
    SELECT *,
        strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d')::DATE AS order_date,
        strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d')::DATE AS ship_date,
        strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d')::DATE AS due_date
    FROM crm_sales_details
)
SELECT *,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter,
    CAST(dayofweek(order_date) AS INTEGER) AS order_day_of_week,
    CAST(ship_date - order_date AS INTEGER) AS days_to_ship,
    CAST(due_date - ship_date AS INTEGER) AS days_until_due
FROM d
