WITH {enriched_rows},
launch AS (
  SELECT coin, token_first_trade_dt, CAST(token_first_trade_time_utc AS TIMESTAMP) AS first_ts FROM first_dict
  WHERE token_first_trade_dt IN (SELECT DISTINCT block_date_utc FROM enriched)
),
early AS (
  SELECT l.coin, count(*) AS rows_24h, sum(e.usdt_amount) AS usdt_24h, sum(e.mev_victim_flg) AS victims
  FROM launch l JOIN enriched e ON e.coin = l.coin
  WHERE CAST(e.block_time_utc AS TIMESTAMP) >= l.first_ts AND CAST(e.block_time_utc AS TIMESTAMP) < l.first_ts + INTERVAL 24 HOURS
  GROUP BY l.coin
)
SELECT l.token_first_trade_dt, count(*) AS launches, count(e.rows_24h) AS traded, CAST(coalesce(sum(e.rows_24h), 0) AS BIGINT) AS rows_24h,
       sum(e.usdt_24h) AS usdt_24h, CAST(coalesce(sum(e.victims), 0) AS BIGINT) AS sandwiched_24h
FROM launch l LEFT JOIN early e ON e.coin = l.coin
GROUP BY l.token_first_trade_dt
