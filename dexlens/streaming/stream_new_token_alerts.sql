-- Coins absent from the stored first-trade table, with their earliest swap, the smallest
-- pool among swaps at that time, and whether that pool pairs the coin with SOL.
WITH s AS (
  SELECT CASE WHEN base_coin <> 'So11111111111111111111111111111111111111112' THEN base_coin ELSE quote_coin END AS coin,
         block_time, raydium_market_id,
         base_coin = 'So11111111111111111111111111111111111111112' OR quote_coin = 'So11111111111111111111111111111111111111112' AS sol_pair
  FROM swaps
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY coin ORDER BY block_time, raydium_market_id NULLS FIRST, sol_pair) AS rn FROM s
  WHERE coin NOT IN (SELECT coin FROM token_first_trades WHERE coin IS NOT NULL)
)
SELECT coin, block_time AT TIME ZONE 'UTC' AS first_swap_time, raydium_market_id, sol_pair AS quote_side_sol
FROM r WHERE rn = 1
