-- Profitability per product brand.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT p.brand, COUNT(*) AS total_items,
    CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
    CAST(SUM(l.cost) AS DECIMAL(38,2)) AS total_cost,
    CAST(SUM(profit) AS DECIMAL(38,2)) AS total_profit,
    AVG(CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END) AS avg_margin
FROM priced l JOIN products p USING (productkey)
GROUP BY p.brand
ORDER BY total_profit DESC NULLS FIRST, p.brand
