-- Every order line priced per unit, exact and unrounded, quantity ignored.
SELECT orderkey, linenumber, customerkey, productkey, quantity,
    CAST(netprice AS DECIMAL(18,6)) AS unit_revenue,
    CAST(unitcost AS DECIMAL(18,6)) AS unit_cost,
    CAST(CAST(netprice AS DECIMAL(18,6)) - CAST(unitcost AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS unit_profit
FROM order_lines
