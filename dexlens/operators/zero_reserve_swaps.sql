SELECT signature, raydium_market_id, block_time AT TIME ZONE 'UTC' AS block_time, base_pool_balance_before,
       base_pool_balance_after, quote_pool_balance_before, quote_pool_balance_after
FROM (SELECT DISTINCT * FROM swaps)
WHERE base_pool_balance_before <= 0 OR base_pool_balance_after <= 0 OR quote_pool_balance_before <= 0
   OR quote_pool_balance_after <= 0
