-- Months of each year ranked by revenue.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), per_month AS (
    SELECT d.year, d.monthnumber AS month_number, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue
    FROM priced l JOIN calendar_days d ON d.date = l.orderdate
    GROUP BY d.year, d.monthnumber
)
SELECT year, month_number, total_revenue,
    CAST(RANK() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS FIRST) AS INTEGER) AS revenue_rank
FROM per_month
