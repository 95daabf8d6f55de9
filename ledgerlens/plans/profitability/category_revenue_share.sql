-- Each category's share of all revenue.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), per_category AS (
    SELECT p.categoryname, CAST(SUM(revenue) AS DECIMAL(38,2)) AS total_revenue
    FROM priced l JOIN products p USING (productkey)
    GROUP BY p.categoryname
)
SELECT categoryname, total_revenue,
    CASE WHEN SUM(total_revenue) OVER () <> 0
         THEN CAST(total_revenue AS DOUBLE) / CAST(SUM(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM per_category
