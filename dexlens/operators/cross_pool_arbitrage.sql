-- Buy pool: the smallest pool of a 'B' row for which some 'S' row has another pool;
-- sell pool: the smallest pool of an 'S' row other than the buy pool.
WITH {enriched_rows},
pairs AS (
  SELECT b.signature, b.coin, b.raydium_market_id AS buy_market, s.raydium_market_id AS sell_market
  FROM matched b JOIN matched s ON s.signature = b.signature AND s.coin = b.coin
  WHERE b.direction = 'B' AND s.direction = 'S' AND b.raydium_market_id IS NOT NULL AND s.raydium_market_id IS NOT NULL
    AND b.raydium_market_id <> s.raydium_market_id
),
pick AS (
  SELECT signature, coin, min(buy_market) AS buy_market FROM pairs GROUP BY ALL
),
pick2 AS (
  SELECT p.signature, p.coin, p.buy_market, min(x.sell_market) AS sell_market
  FROM pick p JOIN pairs x ON x.signature = p.signature AND x.coin = p.coin AND x.buy_market = p.buy_market
  GROUP BY ALL
),
flows AS (
  SELECT signature, coin, min(signing_wallet) AS signing_wallet, min(slot) AS slot,
         coalesce(sum(abs(lamports) * 1e-9) FILTER (WHERE direction = 'B'), 0) AS sol_in,
         coalesce(sum(abs(lamports) * 1e-9) FILTER (WHERE direction = 'S'), 0) AS sol_out
  FROM dtrades GROUP BY ALL
)
SELECT p.signature, p.coin, f.signing_wallet, f.slot, p.buy_market, p.sell_market, f.sol_in, f.sol_out,
       f.sol_out - f.sol_in AS gain_sol
FROM pick2 p JOIN flows f ON f.signature = p.signature AND f.coin = p.coin
