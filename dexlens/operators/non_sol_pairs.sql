WITH pairs AS (
  SELECT raydium_market_id, base_coin, quote_coin, count(*) AS n, min(block_time) AS first_time, max(block_time) AS last_time
  FROM swaps
  WHERE base_coin <> 'So11111111111111111111111111111111111111112' AND quote_coin <> 'So11111111111111111111111111111111111111112'
  GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY raydium_market_id ORDER BY n DESC, base_coin, quote_coin) AS rn,
         CAST(sum(n) OVER (PARTITION BY raydium_market_id) AS BIGINT) AS swaps,
         min(first_time) OVER (PARTITION BY raydium_market_id) AS f,
         max(last_time) OVER (PARTITION BY raydium_market_id) AS l
  FROM pairs
)
SELECT raydium_market_id, base_coin, quote_coin, swaps, f AT TIME ZONE 'UTC' AS first_time, l AT TIME ZONE 'UTC' AS last_time
FROM ranked WHERE rn = 1
