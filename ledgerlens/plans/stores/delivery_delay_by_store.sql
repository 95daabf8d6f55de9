-- Days from order to delivery per store and order month; early and undelivered lines counted apart.
WITH timed AS (
    SELECT storekey, orderdate, deliverydate,
        CAST(deliverydate - orderdate AS INTEGER) AS delay
    FROM order_lines
)
SELECT storekey,
    CAST(year(orderdate) AS INTEGER) AS year,
    CAST(month(orderdate) AS INTEGER) AS month_number,
    COUNT(*) AS line_count,
    COUNT(*) FILTER (WHERE deliverydate IS NULL) AS undelivered_lines,
    COUNT(*) FILTER (WHERE delay < 0) AS early_lines,
    COUNT(*) FILTER (WHERE delay = 0) AS same_day_lines,
    AVG(delay) FILTER (WHERE delay >= 0) AS avg_delay_days,
    MAX(delay) FILTER (WHERE delay >= 0) AS max_delay_days
FROM timed
GROUP BY 1, 2, 3
