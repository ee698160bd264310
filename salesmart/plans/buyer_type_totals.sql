-- Lines, units and revenue per buyer type of the line quantity.
SELECT CASE WHEN sls_quantity > 5 THEN 'Bulk Buyer' WHEN sls_quantity > 2 THEN 'Regular Buyer' ELSE 'Single Buyer' END AS buyer_type,
    COUNT(*) AS lines, CAST(SUM(sls_quantity) AS BIGINT) AS total_quantity, CAST(SUM(sls_sales) AS BIGINT) AS total_revenue
FROM crm_sales_details GROUP BY 1
