WITH {enriched_rows}
SELECT transaction_id, signature, signing_wallet, coin, direction, block_time_utc, usdt_amount, slippage_perc, mev_victim_flg
FROM enriched WHERE usdt_amount >= 10000
