-- The five products with the highest revenue per category, ties kept.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), per_product AS (
    SELECT p.categoryname, p.productkey, p.productname, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
    FROM priced l JOIN products p USING (productkey)
    GROUP BY p.categoryname, p.productkey, p.productname
), ranked AS (
    SELECT *, CAST(RANK() OVER (PARTITION BY categoryname ORDER BY revenue DESC NULLS FIRST) AS INTEGER) AS rank
    FROM per_product
)
SELECT categoryname, productkey, productname, revenue, rank FROM ranked WHERE rank <= 5
