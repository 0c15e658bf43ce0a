WITH {enriched_rows}
SELECT CAST(floor((epoch(CAST(block_time_utc AS TIMESTAMP)) - epoch(CAST(token_first_trade_time_utc AS TIMESTAMP))) / 3600) AS BIGINT) AS age_hours,
       count(*) AS rows, count(DISTINCT coin) AS coins, sum(usdt_amount) AS usdt_volume, CAST(sum(mev_victim_flg) AS BIGINT) AS victim_rows
FROM enriched WHERE token_first_trade_time_utc IS NOT NULL
GROUP BY 1
