-- Pairs of products that share an order.
WITH baskets AS (SELECT DISTINCT orderkey, productkey FROM order_lines JOIN products USING (productkey)),
held AS (SELECT productkey, COUNT(*) AS n FROM baskets GROUP BY 1),
every AS (SELECT COUNT(DISTINCT orderkey)::DOUBLE AS n FROM baskets)
SELECT a.productkey AS product_a, b.productkey AS product_b, COUNT(*) AS order_count, COUNT(*) / ANY_VALUE(every.n) AS support,
    COUNT(*) / ANY_VALUE(ha.n)::DOUBLE AS confidence_a_to_b, COUNT(*) / ANY_VALUE(hb.n)::DOUBLE AS confidence_b_to_a,
    COUNT(*) * ANY_VALUE(every.n) / (ANY_VALUE(ha.n) * ANY_VALUE(hb.n)) AS lift
FROM baskets a JOIN baskets b ON a.orderkey = b.orderkey AND a.productkey < b.productkey
JOIN held ha ON ha.productkey = a.productkey JOIN held hb ON hb.productkey = b.productkey CROSS JOIN every
GROUP BY 1, 2
