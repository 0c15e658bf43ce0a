WITH {enriched_rows}
SELECT coin, token_first_trade_time_utc, token_first_trade_dt FROM swapped
