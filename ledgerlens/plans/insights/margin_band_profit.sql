-- Lines, revenue and profit per margin band.
WITH priced AS (
    SELECT CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * quantity - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), signed AS (
    SELECT *, ABS(revenue) AS size, CASE WHEN revenue < 0 THEN -profit ELSE profit END AS gain FROM priced
), banded AS (
    SELECT *, CASE WHEN revenue = 0 THEN 0 WHEN gain < 0 THEN 1 WHEN gain <= size * 0.25 THEN 2 WHEN gain <= size * 0.35 THEN 3
        WHEN gain <= size * 0.45 THEN 4 WHEN gain <= size * 0.55 THEN 5 WHEN gain <= size * 0.65 THEN 6
        WHEN gain <= size * 0.75 THEN 7 WHEN gain > size * 0.75 THEN 8 END AS band
    FROM signed
)
SELECT band, [0, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75][CASE WHEN band >= 2 THEN band - 1 END]::DOUBLE AS lower_edge,
    [0, 0.25, 0.35, 0.45, 0.55, 0.65, 0.75][CASE WHEN band BETWEEN 1 AND 7 THEN band END]::DOUBLE AS upper_edge,
    COUNT(*) AS line_count, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, CAST(SUM(profit) AS DECIMAL(38,2)) AS profit
FROM banded GROUP BY band
