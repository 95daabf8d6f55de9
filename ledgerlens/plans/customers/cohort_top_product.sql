-- Top product name by unit-price revenue per cohort, ties kept.
WITH per_name AS (
    SELECT CASE
        WHEN year(c.startdt) BETWEEN 1980 AND 1985 THEN '1980 - 1985'
        WHEN year(c.startdt) BETWEEN 1986 AND 1990 THEN '1986 - 1990'
        WHEN year(c.startdt) BETWEEN 1991 AND 1995 THEN '1991 - 1995'
        WHEN year(c.startdt) BETWEEN 1996 AND 2000 THEN '1996 - 2000'
        WHEN year(c.startdt) BETWEEN 2001 AND 2005 THEN '2001 - 2005'
        WHEN year(c.startdt) BETWEEN 2006 AND 2010 THEN '2006 - 2010'
        WHEN year(c.startdt) BETWEEN 2011 AND 2015 THEN '2011 - 2015'
        WHEN year(c.startdt) BETWEEN 2016 AND 2020 THEN '2016 - 2020'
    END AS cohort_bucket, p.productname, SUM(CAST(l.netprice AS DECIMAL(18,6))) AS revenue
    FROM order_lines l JOIN customers c USING (customerkey) JOIN products p USING (productkey)
    GROUP BY 1, 2
), ranked AS (
    SELECT *, RANK() OVER (PARTITION BY cohort_bucket ORDER BY revenue DESC NULLS FIRST) AS r FROM per_name
)
SELECT cohort_bucket, productname AS top_product, CAST(ROUND(revenue, 2) AS DECIMAL(38,2)) AS product_revenue
FROM ranked
WHERE r = 1
ORDER BY cohort_bucket NULLS LAST, top_product
