-- Per category, all years folded into months, ranked by profit.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), per_month AS (
    SELECT p.categoryname, d.monthnumber AS month_number,
        CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue, CAST(SUM(profit) AS DECIMAL(38,2)) AS total_profit
    FROM priced l JOIN products p USING (productkey) JOIN calendar_days d ON d.date = l.orderdate
    GROUP BY p.categoryname, d.monthnumber
)
SELECT categoryname, month_number, total_revenue, total_profit,
    CAST(RANK() OVER (PARTITION BY categoryname ORDER BY total_profit DESC NULLS FIRST) AS INTEGER) AS profit_rank
FROM per_month
