WITH {enriched_rows}
SELECT transaction_id, signature, coin, raydium_market_id, direction, slippage_perc, sol_amount, base_pool_balance_before,
       mev_victim_flg
FROM enriched WHERE abs(slippage_perc) > 0.05
