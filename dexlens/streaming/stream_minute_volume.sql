WITH {enriched_rows}
SELECT minute, coin, count(*) AS trades, count(*) FILTER (WHERE direction = 'B') AS buys,
       count(DISTINCT signing_wallet) AS wallets, sum(abs(lamports) * 1e-9) AS sol_volume,
       sum(abs(coin_amount) * 1e-6) AS coin_volume
FROM prepared GROUP BY minute, coin
