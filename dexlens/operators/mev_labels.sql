WITH {enriched_rows}
SELECT signature, coin, direction, raydium_market_id, slot, tx_idx, transaction_id, mev_transactio_flg,
       mev_victim_flg, mev_type
FROM enriched
