WITH {enriched_rows},
p AS (
  SELECT *, CASE WHEN mev_type = 'B' THEN back_sol - front_sol ELSE front_sol - back_sol END - (front_fee + back_fee) AS net_sol
  FROM sandwich
)
SELECT CAST(victim_time AT TIME ZONE 'UTC' AS DATE) AS block_date_utc, raydium_market_id, count(*) AS sandwiches,
       count(DISTINCT attacker_wallet) AS attackers, count(DISTINCT victim_wallet) AS victims,
       sum(victim_usdt) AS victim_usdt, sum(net_sol) AS attacker_net_sol,
       sum(net_sol * victim_sol_price) AS attacker_net_usdt
FROM p GROUP BY 1, 2
