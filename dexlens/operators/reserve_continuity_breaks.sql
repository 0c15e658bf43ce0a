WITH {enriched_rows},
r AS (
  SELECT DISTINCT raydium_market_id, slot, tx_idx, signature, base_pool_balance_before_corrected,
         base_pool_balance_after_corrected, quote_pool_balance_before_corrected, quote_pool_balance_after_corrected
  FROM matched WHERE raydium_market_id IS NOT NULL
),
l AS (
  SELECT *,
    lag(slot) OVER w AS prev_slot, lag(tx_idx) OVER w AS prev_tx_idx,
    base_pool_balance_before_corrected - lag(base_pool_balance_after_corrected) OVER w AS base_gap,
    quote_pool_balance_before_corrected - lag(quote_pool_balance_after_corrected) OVER w AS quote_gap
  FROM r
  WINDOW w AS (PARTITION BY raydium_market_id ORDER BY slot NULLS FIRST, tx_idx NULLS FIRST, signature NULLS FIRST,
               CASE WHEN base_pool_balance_after_corrected < base_pool_balance_before_corrected
                    THEN -base_pool_balance_before_corrected ELSE base_pool_balance_before_corrected END NULLS FIRST,
               base_pool_balance_before_corrected NULLS FIRST, base_pool_balance_after_corrected NULLS FIRST,
               quote_pool_balance_before_corrected NULLS FIRST, quote_pool_balance_after_corrected NULLS FIRST)
)
SELECT raydium_market_id, slot, tx_idx, signature, prev_slot, prev_tx_idx, base_gap, quote_gap
FROM l WHERE prev_slot IS NOT NULL AND (base_gap <> 0 OR quote_gap <> 0)
