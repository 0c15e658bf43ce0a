SELECT block_time AT TIME ZONE 'UTC' AS block_time, signature, signing_wallet, coin, direction, slot, tx_idx,
       coin_amount, lamports, provided_gas_fee, provided_gas_limit, fee, consumed_gas, count(*) AS copies
FROM trades GROUP BY ALL HAVING count(*) >= 2
