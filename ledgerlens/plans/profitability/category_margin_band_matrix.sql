-- Lines per product category and margin band.
WITH priced AS (
    SELECT *,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS revenue,
        CAST(ROUND(CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS cost,
        CAST(ROUND(CAST(netprice AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0))
                   - CAST(unitcost AS DECIMAL(18,6)) * CAST(quantity AS DECIMAL(18,0)), 2) AS DECIMAL(18,2)) AS profit
    FROM order_lines
), banded AS (
    SELECT p.categoryname, CASE
        WHEN revenue = 0 THEN 'No Revenue'
        WHEN profit * SIGN(revenue) < 0.25 * ABS(revenue) THEN '< 25%'
        WHEN profit * SIGN(revenue) <= 0.35 * ABS(revenue) THEN '25% - 35%'
        WHEN profit * SIGN(revenue) <= 0.45 * ABS(revenue) THEN '35% - 45%'
        WHEN profit * SIGN(revenue) <= 0.55 * ABS(revenue) THEN '45% - 55%'
        WHEN profit * SIGN(revenue) <= 0.65 * ABS(revenue) THEN '55% - 65%'
        WHEN profit * SIGN(revenue) <= 0.75 * ABS(revenue) THEN '65% - 75%'
        WHEN profit * SIGN(revenue) > 0.75 * ABS(revenue) THEN '> 75%'
    END AS margin_band
    FROM priced l JOIN products p USING (productkey)
)
SELECT categoryname, margin_band, COUNT(*) AS item_count
FROM banded
GROUP BY categoryname, margin_band
