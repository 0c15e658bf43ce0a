WITH {enriched_rows}
SELECT l.coin, CAST(l.token_first_trade_time_utc AS TIMESTAMP) AS stored_time,
       min(s.block_time) AT TIME ZONE 'UTC' AS earliest_swap,
       CAST(epoch(CAST(l.token_first_trade_time_utc AS TIMESTAMP)) AS BIGINT)
         - CAST(epoch(min(s.block_time)) AS BIGINT) AS lag_seconds
FROM listed l JOIN swap_coin s ON s.coin = l.coin
GROUP BY l.coin, l.token_first_trade_time_utc
HAVING min(s.block_time) AT TIME ZONE 'UTC' < CAST(l.token_first_trade_time_utc AS TIMESTAMP)
