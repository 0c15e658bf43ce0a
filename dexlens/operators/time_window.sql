-- Trades of 2025-02-15 23:55:00 <= block_time < 2025-02-16 00:05:00, repeats kept.
SELECT block_time AT TIME ZONE 'UTC' AS block_time, signature, signing_wallet, coin, direction, slot, tx_idx,
       coin_amount, lamports, provided_gas_fee, provided_gas_limit, fee, consumed_gas
FROM trades
WHERE block_time >= TIMESTAMPTZ '2025-02-15 23:55:00+00' AND block_time < TIMESTAMPTZ '2025-02-16 00:05:00+00'
