-- Revenue per product category.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT p.categoryname, COUNT(*) AS total_items,
    CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue,
    CASE WHEN COUNT(revenue) > 0 THEN CAST(SUM(revenue) AS DOUBLE) / COUNT(revenue) END AS avg_revenue_per_item
FROM priced l JOIN products p USING (productkey)
GROUP BY p.categoryname
ORDER BY total_revenue DESC NULLS FIRST, p.categoryname
