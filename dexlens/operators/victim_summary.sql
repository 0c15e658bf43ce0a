WITH {enriched_rows},
v AS (
  SELECT victim_wallet, count(*) AS times, count(DISTINCT attacker_wallet) AS attackers,
         count(DISTINCT victim_coin) AS coins, sum(victim_usdt) AS victim_usdt
  FROM sandwich GROUP BY victim_wallet
),
t AS (SELECT signing_wallet, count(*) AS trades FROM metrics GROUP BY signing_wallet)
SELECT v.victim_wallet, v.times, v.attackers, v.coins, v.victim_usdt, t.trades, v.times / t.trades AS share
FROM v JOIN t ON t.signing_wallet = v.victim_wallet
