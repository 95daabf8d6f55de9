-- Per buying customer: orders, lines, units, revenue, profit and first and last day.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT customerkey, COUNT(DISTINCT orderkey) AS order_count, COUNT(*) AS line_count,
    CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
    CAST(SUM(profit) AS DECIMAL(38,2)) AS profit, MIN(orderdate) AS first_order, MAX(orderdate) AS last_order
FROM priced
GROUP BY customerkey
