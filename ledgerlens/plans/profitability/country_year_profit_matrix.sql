-- Profit with customer countries as rows and years 2016 to 2023 as columns.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
)
SELECT c.countryfull AS country,
    CAST(SUM(CASE WHEN d.year = 2016 THEN profit END) AS DECIMAL(38,2)) AS y2016,
    CAST(SUM(CASE WHEN d.year = 2017 THEN profit END) AS DECIMAL(38,2)) AS y2017,
    CAST(SUM(CASE WHEN d.year = 2018 THEN profit END) AS DECIMAL(38,2)) AS y2018,
    CAST(SUM(CASE WHEN d.year = 2019 THEN profit END) AS DECIMAL(38,2)) AS y2019,
    CAST(SUM(CASE WHEN d.year = 2020 THEN profit END) AS DECIMAL(38,2)) AS y2020,
    CAST(SUM(CASE WHEN d.year = 2021 THEN profit END) AS DECIMAL(38,2)) AS y2021,
    CAST(SUM(CASE WHEN d.year = 2022 THEN profit END) AS DECIMAL(38,2)) AS y2022,
    CAST(SUM(CASE WHEN d.year = 2023 THEN profit END) AS DECIMAL(38,2)) AS y2023
FROM priced l JOIN customers c USING (customerkey) JOIN calendar_days d ON d.date = l.orderdate
GROUP BY c.countryfull
ORDER BY country
