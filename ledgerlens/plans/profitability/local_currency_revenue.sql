-- Revenue per currency and year, in reporting and in local currency.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT currencycode, CAST(year(orderdate) AS INTEGER) AS year, COUNT(*) AS line_count,
    CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue,
    CAST(ROUND(SUM(revenue * CAST(exchangerate AS DECIMAL(18,6))), 2) AS DECIMAL(38,2)) AS local_revenue,
    COUNT(CASE WHEN revenue IS NOT NULL AND exchangerate IS NULL THEN 1 END) AS unconverted_lines
FROM priced
GROUP BY currencycode, year(orderdate)
