WITH {enriched_rows},
m AS (
  SELECT signature, coin, direction, count(*) AS swaps, count(DISTINCT raydium_market_id) AS markets
  FROM norm GROUP BY signature, coin, direction HAVING count(*) >= 2
),
t AS (SELECT signature, coin, direction, count(*) AS trade_rows FROM dtrades GROUP BY ALL)
SELECT m.signature, m.coin, m.direction, m.swaps, m.markets, coalesce(t.trade_rows, 0) AS trade_rows,
       m.swaps * coalesce(t.trade_rows, 0) AS joined_rows
FROM m LEFT JOIN t ON t.signature IS NOT DISTINCT FROM m.signature AND t.coin IS NOT DISTINCT FROM m.coin
                  AND t.direction IS NOT DISTINCT FROM m.direction
