WITH {enriched_rows}
SELECT signature, coin, direction, slot, tx_idx, raydium_market_id, coin_amount_h, sol_amount, fee_h,
       provided_gas_fee_h, provided_gas_limit_h, consumed_gas_h, quote_pool_balance_before, quote_pool_balance_after,
       base_pool_balance_before, base_pool_balance_after
FROM base
