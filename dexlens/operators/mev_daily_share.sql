WITH {enriched_rows}
SELECT block_date_utc, coin, count(*) AS rows, count(*) FILTER (WHERE mev_victim_flg = 1) AS victims,
       count(*) FILTER (WHERE mev_transactio_flg = 1) AS legs,
       count(*) FILTER (WHERE mev_victim_flg = 1) / count(*) AS victim_share,
       sum(usdt_amount) AS usdt_volume, sum(usdt_amount) FILTER (WHERE mev_victim_flg = 1) AS victim_usdt
FROM enriched GROUP BY block_date_utc, coin
