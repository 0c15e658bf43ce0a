WITH {enriched_rows},
r AS (
  SELECT *, row_number() OVER (PARTITION BY raydium_market_id, date_trunc('minute', block_time AT TIME ZONE 'UTC') ORDER BY slot, tx_idx, transaction_id) AS first_rn,
         row_number() OVER (PARTITION BY raydium_market_id, date_trunc('minute', block_time AT TIME ZONE 'UTC') ORDER BY slot DESC, tx_idx DESC, transaction_id DESC) AS last_rn
  FROM enriched WHERE raydium_market_id IS NOT NULL AND price_after_deal IS NOT NULL
)
SELECT raydium_market_id, date_trunc('minute', block_time AT TIME ZONE 'UTC') AS minute,
       max(price_after_deal) FILTER (WHERE first_rn = 1) AS open, max(price_after_deal) AS high,
       min(price_after_deal) AS low, max(price_after_deal) FILTER (WHERE last_rn = 1) AS close,
       count(*) AS trades, sum(sol_amount) AS sol_volume
FROM r GROUP BY 1, 2
