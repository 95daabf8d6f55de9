-- Distinct customers per state of the United States.
SELECT statefull AS state, COUNT(DISTINCT customerkey) AS customer_count
FROM customers
WHERE countryfull = 'United States'
GROUP BY statefull
ORDER BY customer_count DESC, state NULLS LAST
