WITH {enriched_rows}
SELECT raydium_market_id, slot, victim_tx_idx, mev_type, attacker_wallet, victim_wallet, front_signature,
       victim_signature, back_signature
FROM sandwich
