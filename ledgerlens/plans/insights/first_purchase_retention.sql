-- Returning customers and their revenue per month of first purchase.
WITH bought AS (
    SELECT customerkey, CAST(date_trunc('month', orderdate) AS DATE) AS month, CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS revenue
    FROM order_lines JOIN calendar_days ON orderdate = date WHERE quantity > 0
), started AS (SELECT customerkey, MIN(month) AS cohort_month FROM bought GROUP BY 1)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_since,
    (SELECT COUNT(*) FROM started s WHERE s.cohort_month = started.cohort_month) AS cohort_size,
    COUNT(DISTINCT customerkey) AS active_customers,
    COUNT(DISTINCT customerkey) / (SELECT COUNT(*) FROM started s WHERE s.cohort_month = started.cohort_month)::DOUBLE AS retention,
    CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
FROM bought JOIN started USING (customerkey) GROUP BY 1, 2
