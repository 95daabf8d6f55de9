-- Products whose lines together lose money or break even.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT p.productkey, p.productname, p.categoryname, COUNT(*) AS line_count,
    CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit
FROM priced l JOIN products p USING (productkey)
GROUP BY p.productkey, p.productname, p.categoryname
HAVING SUM(profit) <= 0
ORDER BY profit, p.productkey
