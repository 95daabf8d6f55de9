-- Correlation of start year and unit-price spend of California customers.
WITH spend AS (
    SELECT customerkey, SUM(CAST(netprice AS DECIMAL(18,6))) AS spend FROM order_lines GROUP BY customerkey
), starters AS (
    SELECT customerkey, MIN(year(startdt)) AS start_year
    FROM customers
    WHERE statefull = 'California' AND startdt IS NOT NULL
    GROUP BY customerkey
    HAVING COUNT(DISTINCT year(startdt)) = 1
), paired AS (
    SELECT start_year, spend FROM starters JOIN spend USING (customerkey) WHERE spend IS NOT NULL
)
SELECT COUNT(*) AS customer_count,
    CASE WHEN COUNT(*) >= 2 AND NOT isnan(corr(CAST(start_year AS DOUBLE), CAST(spend AS DOUBLE)))
         THEN corr(CAST(start_year AS DOUBLE), CAST(spend AS DOUBLE)) END AS correlation
FROM paired
