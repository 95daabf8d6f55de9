-- Distinct customers per country.
SELECT countryfull AS country, COUNT(DISTINCT customerkey) AS customer_count
FROM customers
GROUP BY countryfull
ORDER BY customer_count DESC, country NULLS LAST
