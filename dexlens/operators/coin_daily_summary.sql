WITH {enriched_rows}
SELECT block_date_utc, coin, count(*) AS rows, count(*) FILTER (WHERE direction = 'B') AS buys,
       count(*) FILTER (WHERE direction = 'S') AS sells, count(DISTINCT signing_wallet) AS wallets,
       sum(coin_amount) AS coin_volume, sum(sol_amount) AS sol_volume, sum(usdt_amount) AS usdt_volume,
       coalesce(sum(sol_amount) FILTER (WHERE direction = 'B'), 0) - coalesce(sum(sol_amount) FILTER (WHERE direction = 'S'), 0) AS net_sol_in
FROM enriched GROUP BY block_date_utc, coin
