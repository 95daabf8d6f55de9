-- Distinct customers per country and cohort bucket.
SELECT c.countryfull AS country, CASE
        WHEN year(c.startdt) BETWEEN 1980 AND 1985 THEN '1980 - 1985'
        WHEN year(c.startdt) BETWEEN 1986 AND 1990 THEN '1986 - 1990'
        WHEN year(c.startdt) BETWEEN 1991 AND 1995 THEN '1991 - 1995'
        WHEN year(c.startdt) BETWEEN 1996 AND 2000 THEN '1996 - 2000'
        WHEN year(c.startdt) BETWEEN 2001 AND 2005 THEN '2001 - 2005'
        WHEN year(c.startdt) BETWEEN 2006 AND 2010 THEN '2006 - 2010'
        WHEN year(c.startdt) BETWEEN 2011 AND 2015 THEN '2011 - 2015'
        WHEN year(c.startdt) BETWEEN 2016 AND 2020 THEN '2016 - 2020'
    END AS cohort_bucket, COUNT(DISTINCT c.customerkey) AS customer_count
FROM customers c
GROUP BY 1, 2
