-- Units and unit-price revenue per category in four states.
SELECT c.statefull AS state, p.categoryname, CAST(SUM(l.quantity) AS BIGINT) AS total_items,
    CAST(SUM(CAST(l.netprice AS DECIMAL(18,6))) AS DECIMAL(38,6)) AS total_revenue
FROM order_lines l JOIN customers c USING (customerkey) JOIN products p USING (productkey)
WHERE c.statefull IN ('California', 'Texas', 'Florida', 'New York')
GROUP BY c.statefull, p.categoryname
ORDER BY state, total_revenue DESC NULLS FIRST, p.categoryname
