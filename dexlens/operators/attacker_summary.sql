WITH {enriched_rows},
p AS (
  SELECT *, CASE WHEN mev_type = 'B' THEN back_sol - front_sol ELSE front_sol - back_sol END - (front_fee + back_fee) AS net_sol
  FROM sandwich
),
a AS (
  SELECT attacker_wallet, count(*) AS sandwiches, count(DISTINCT victim_wallet) AS victims,
         count(DISTINCT raydium_market_id) AS markets, count(DISTINCT victim_coin) AS coins, sum(net_sol) AS net_sol,
         sum(net_sol * victim_sol_price) AS net_usdt, min(victim_time) AT TIME ZONE 'UTC' AS first_time,
         max(victim_time) AT TIME ZONE 'UTC' AS last_time
  FROM p GROUP BY attacker_wallet
)
SELECT *, CAST(dense_rank() OVER (ORDER BY sandwiches DESC, net_sol DESC) AS INTEGER) AS rank FROM a
