SELECT CASE WHEN grouping(category) + grouping(country) + grouping(year) = 3 THEN 'all' ELSE
         concat_ws('+', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(country) = 0 THEN 'country' END,
                   CASE WHEN grouping(year) = 0 THEN 'year' END) END AS level,
       category, country, year, count(*) AS line_count, count(DISTINCT customerkey) AS customer_count, sum(revenue) AS revenue, sum(profit) AS profit
FROM (SELECT p.categoryname AS category, c.countryfull AS country, d.year, l.customerkey,
             round(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS revenue,
             round(CAST(netprice AS DECIMAL(18,6)) * quantity - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS profit
      FROM order_lines l JOIN products p USING (productkey) JOIN customers c USING (customerkey) JOIN calendar_days d ON d.date = l.orderdate)
GROUP BY CUBE (category, country, year)
HAVING count(*) > 0
