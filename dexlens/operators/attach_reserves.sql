WITH {enriched_rows}
SELECT signature, signing_wallet, coin, direction, slot, tx_idx, raydium_market_id,
       base_pool_balance_before_corrected, base_pool_balance_after_corrected,
       quote_pool_balance_before_corrected, quote_pool_balance_after_corrected
FROM matched
