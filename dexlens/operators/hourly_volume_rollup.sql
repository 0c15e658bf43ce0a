WITH {enriched_rows},
h AS (SELECT date_trunc('hour', CAST(block_time_utc AS TIMESTAMP)) AS hour, coin, usdt_amount FROM enriched)
SELECT hour, coin, 0 AS level, count(*) AS rows, sum(usdt_amount) AS usdt_volume FROM h GROUP BY hour, coin
UNION ALL
SELECT hour, NULL, 1, count(*), sum(usdt_amount) FROM h GROUP BY hour
UNION ALL
SELECT NULL, NULL, 2, count(*), sum(usdt_amount) FROM h
