-- Coins swapped on 2025-02-16 (UTC) that the stored table lacks, with that day's earliest swap.
SELECT coin, strftime(min(block_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS token_first_trade_time_utc,
       CAST(min(block_time) AT TIME ZONE 'UTC' AS DATE) AS token_first_trade_dt
FROM (
  SELECT CASE WHEN base_coin <> 'So11111111111111111111111111111111111111112' THEN base_coin ELSE quote_coin END AS coin,
         block_time
  FROM swaps
  WHERE block_time >= TIMESTAMPTZ '2025-02-16 00:00:00+00' AND block_time < TIMESTAMPTZ '2025-02-17 00:00:00+00'
) s
WHERE coin NOT IN (SELECT coin FROM token_first_trades WHERE coin IS NOT NULL)
GROUP BY coin
