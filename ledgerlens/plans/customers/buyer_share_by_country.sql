-- Customers per country and the share of them that ever bought.
WITH people AS (SELECT DISTINCT countryfull AS country, customerkey FROM customers),
buyers AS (SELECT DISTINCT customerkey FROM order_lines)
SELECT country, COUNT(*) AS customer_count, COUNT(b.customerkey) AS buyer_count,
    CAST(COUNT(b.customerkey) AS DOUBLE) / COUNT(*) AS buyer_share
FROM people LEFT JOIN buyers b USING (customerkey)
GROUP BY country
ORDER BY customer_count DESC, country NULLS LAST
