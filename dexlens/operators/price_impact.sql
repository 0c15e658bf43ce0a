WITH {enriched_rows}
SELECT signature, coin, direction, slot, tx_idx, raydium_market_id, price_before_deal, price_after_deal, slippage_perc
FROM metrics
