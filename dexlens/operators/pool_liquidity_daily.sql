WITH {enriched_rows},
r AS (
  SELECT *, row_number() OVER (PARTITION BY raydium_market_id, block_date_utc ORDER BY slot DESC, tx_idx DESC, transaction_id DESC) AS rn
  FROM enriched WHERE raydium_market_id IS NOT NULL
)
SELECT raydium_market_id, block_date_utc, coin, base_pool_balance_after, quote_pool_balance_after, liquidity_after,
       slot AS last_slot
FROM r WHERE rn = 1
