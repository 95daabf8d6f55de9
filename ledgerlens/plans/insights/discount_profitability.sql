-- Lines, units, revenue, profit and price given away per category and percent of discount.
WITH priced AS (
    SELECT productkey, quantity, CAST(unitprice AS DECIMAL(18,6)) AS listed, CAST(netprice AS DECIMAL(18,6)) AS paid,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT categoryname,
    CAST(CASE WHEN listed <> 0 THEN ROUND(CAST(100 * (listed - paid) AS DOUBLE) / CAST(listed AS DOUBLE), 0) END AS INTEGER) AS discount_percent,
    COUNT(*) AS line_count, SUM(quantity) AS units, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
    CAST(SUM(profit) AS DECIMAL(38,2)) AS profit,
    CAST(SUM(CAST(ROUND(listed * quantity - paid * quantity, 2) AS DECIMAL(18,2))) AS DECIMAL(38,2)) AS discount_amount
FROM priced JOIN products USING (productkey) GROUP BY 1, 2
