-- Each buyer's last order, orders and revenue with scores from 1 to 5.
WITH buyers AS (
    SELECT customerkey, MAX(orderdate) AS last_order, COUNT(DISTINCT orderkey) AS order_count, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
    FROM (SELECT customerkey, orderkey, orderdate, CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS revenue FROM order_lines)
    GROUP BY 1
)
SELECT customerkey, last_order, CAST((SELECT MAX(last_order) FROM buyers) - last_order AS INTEGER) AS recency_days, order_count, revenue,
    CAST(1 + 5 * (RANK() OVER (ORDER BY last_order) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
    CAST(1 + 5 * (RANK() OVER (ORDER BY order_count) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
    CAST(1 + 5 * (RANK() OVER (ORDER BY revenue NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM buyers
