-- Top category by unit-price revenue per customer country and state.
WITH per_category AS (
    SELECT c.countryfull AS country, c.statefull AS state, p.categoryname, SUM(CAST(l.netprice AS DECIMAL(18,6))) AS revenue
    FROM order_lines l JOIN customers c USING (customerkey) JOIN products p USING (productkey)
    GROUP BY 1, 2, 3
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY country, state ORDER BY revenue DESC NULLS FIRST) AS r FROM per_category
)
SELECT country, state, categoryname AS top_category, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS category_revenue
FROM ranked
WHERE r = 1
