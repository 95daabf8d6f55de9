-- Customers, orders, revenue and profit per gender and age at the order.
WITH priced AS (
    SELECT customerkey, orderkey, orderdate,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), aged AS (
    SELECT p.*, c.gender, year(orderdate) - year(birthday)
        - CASE WHEN strftime(orderdate, '%m%d') < strftime(birthday, '%m%d') THEN 1 ELSE 0 END AS age
    FROM priced p JOIN customers c USING (customerkey)
)
SELECT gender, CAST(FLOOR(age / 10.0) * 10 AS INTEGER) AS age_group, COUNT(DISTINCT customerkey) AS customer_count,
    COUNT(DISTINCT orderkey) AS order_count, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit
FROM aged GROUP BY 1, 2
