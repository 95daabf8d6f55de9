-- The ten customers with the highest revenue per country, ties kept.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), per_customer AS (
    SELECT customerkey, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue FROM priced GROUP BY customerkey
), located AS (
    SELECT DISTINCT c.countryfull AS country, c.customerkey FROM customers c
), ranked AS (
    SELECT country, customerkey, revenue,
        CAST(RANK() OVER (PARTITION BY country ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rank
    FROM per_customer JOIN located USING (customerkey)
)
SELECT * FROM ranked WHERE rank <= 10
