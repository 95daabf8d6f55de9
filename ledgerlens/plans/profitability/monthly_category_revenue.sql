-- Lines, revenue and profit per category and calendar month.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT d.year, d.monthnumber AS month_number, p.categoryname, COUNT(*) AS line_count,
    CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(SUM(profit) AS DECIMAL(38,2)) AS total_profit
FROM priced l JOIN products p USING (productkey) JOIN calendar_days d ON d.date = l.orderdate
GROUP BY d.year, d.monthnumber, p.categoryname
