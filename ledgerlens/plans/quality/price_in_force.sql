-- Each gap is looked up among all lines on its own.
SELECT orderkey, linenumber, orderdate, customerkey, storekey, productkey, quantity,
       coalesce(unitprice, p.value) AS unitprice, netprice, coalesce(unitcost, c.value) AS unitcost,
       currencycode, coalesce(exchangerate, r.value) AS exchangerate,
       list_filter([CASE WHEN exchangerate IS NULL AND r.value IS NOT NULL THEN 'exchangerate' END,
                    CASE WHEN unitcost IS NULL AND c.value IS NOT NULL THEN 'unitcost' END,
                    CASE WHEN unitprice IS NULL AND p.value IS NOT NULL THEN 'unitprice' END], lambda n: n IS NOT NULL) AS filled
FROM order_lines l
LEFT JOIN LATERAL (SELECT o.unitprice AS value FROM order_lines o
                   WHERE l.unitprice IS NULL AND o.productkey = l.productkey AND o.orderdate <= l.orderdate AND o.unitprice IS NOT NULL
                   ORDER BY o.orderdate DESC, o.unitprice DESC LIMIT 1) p ON true
LEFT JOIN LATERAL (SELECT o.unitcost AS value FROM order_lines o
                   WHERE l.unitcost IS NULL AND o.productkey = l.productkey AND o.orderdate <= l.orderdate AND o.unitcost IS NOT NULL
                   ORDER BY o.orderdate DESC, o.unitcost DESC LIMIT 1) c ON true
LEFT JOIN LATERAL (SELECT o.exchangerate AS value FROM order_lines o
                   WHERE l.exchangerate IS NULL AND o.currencycode = l.currencycode AND o.orderdate <= l.orderdate AND o.exchangerate IS NOT NULL
                   ORDER BY o.orderdate DESC, o.exchangerate DESC LIMIT 1) r ON true
