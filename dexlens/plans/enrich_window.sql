WITH {enriched_rows}
SELECT transaction_id, block_date_utc, block_time_utc, block_time_gtm3, signature, signing_wallet, coin, raydium_market_id, slot, tx_idx, direction, coin_amount, sol_amount, provided_gas_fee, provided_gas_limit, fee, consumed_gas, quote_pool_balance_before, quote_pool_balance_after, base_pool_balance_before, base_pool_balance_after, price_before_deal, price_after_deal, slippage_perc, sol_price, usdt_amount, liquidity_before, liquidity_after, token_first_trade_dt, token_first_trade_time_utc, mev_transactio_flg, mev_victim_flg, mev_type
FROM enriched
