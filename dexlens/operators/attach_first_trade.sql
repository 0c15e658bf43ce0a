WITH {enriched_rows}
SELECT p.signature, p.coin, p.direction, p.slot, p.tx_idx, p.signing_wallet, f.token_first_trade_time_utc,
       f.token_first_trade_dt
FROM prepared p LEFT JOIN first_dict f ON p.coin = f.coin
