WITH {enriched_rows}
SELECT signature, coin, direction, slot, tx_idx, raydium_market_id, sol_price, usdt_amount, liquidity_before,
       liquidity_after
FROM metrics
