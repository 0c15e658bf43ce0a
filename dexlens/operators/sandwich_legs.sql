WITH {enriched_rows}
SELECT m.signature, m.signing_wallet, m.coin, m.direction, m.raydium_market_id, m.slot, m.tx_idx, l.role, l.mev_type
FROM legs l JOIN metrics m ON m.transaction_id = l.id
