-- Units and revenue sold and returned per category and order year.
WITH priced AS (
    SELECT productkey, orderdate, quantity,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue
    FROM order_lines
), per_year AS (
    SELECT p.categoryname, CAST(year(l.orderdate) AS INTEGER) AS year,
        SUM(CASE WHEN quantity > 0 THEN quantity END) AS sold_units,
        SUM(CASE WHEN quantity < 0 THEN -quantity END) AS returned_units,
        CAST(SUM(CASE WHEN quantity > 0 THEN revenue END) AS DECIMAL(38,2)) AS sold_revenue,
        CAST(SUM(CASE WHEN quantity < 0 THEN -revenue END) AS DECIMAL(38,2)) AS returned_revenue
    FROM priced l JOIN products p USING (productkey)
    GROUP BY 1, 2
)
SELECT categoryname, year, sold_units, returned_units, sold_revenue, returned_revenue,
    CASE WHEN sold_units > 0 THEN CAST(COALESCE(returned_units, 0) AS DOUBLE) / sold_units END AS return_rate
FROM per_year
