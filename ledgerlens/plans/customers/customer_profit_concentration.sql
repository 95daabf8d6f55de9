WITH profits AS (
  SELECT customerkey, coalesce(sum(round(CAST(netprice AS DECIMAL(18,6)) * quantity - CAST(unitcost AS DECIMAL(18,6)) * quantity, 2)), 0) AS own
  FROM order_lines GROUP BY customerkey),
placed AS (
  SELECT row_number() OVER (ORDER BY own DESC, customerkey) AS place, sum(own) OVER (ORDER BY own DESC, customerkey) AS profit,
         count(*) OVER () AS customers, sum(own) OVER () AS all_profit
  FROM profits)
SELECT CAST(p AS INTEGER) AS top_percent, place AS customer_count, profit,
       CASE WHEN all_profit <> 0 THEN CAST(profit AS DOUBLE) / CAST(all_profit AS DOUBLE) END AS profit_share
FROM range(1, 101) r(p) JOIN placed ON place = (p * customers + 99) // 100
