WITH {enriched_rows},
d AS (SELECT block_date_utc, coin, count(*) AS rows, sum(usdt_amount) AS usdt_volume FROM enriched GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY block_date_utc ORDER BY usdt_volume DESC NULLS LAST, coin) AS rank FROM d)
SELECT block_date_utc, CAST(rank AS INTEGER) AS rank, coin, usdt_volume, rows FROM r WHERE rank <= 10
