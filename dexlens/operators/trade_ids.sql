WITH {enriched_rows}
SELECT signature, coin, direction, slot, tx_idx, raydium_market_id, transaction_id FROM keyed
