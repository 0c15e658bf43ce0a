WITH {enriched_rows}
SELECT block_time AT TIME ZONE 'UTC' AS block_time, signature, signing_wallet, coin, direction, slot, tx_idx,
       coin_amount, lamports, provided_gas_fee, provided_gas_limit, fee, consumed_gas,
       block_time_utc, block_time_gtm3, minute, block_date_utc
FROM prepared
