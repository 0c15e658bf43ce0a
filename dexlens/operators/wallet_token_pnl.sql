WITH {enriched_rows},
t AS (SELECT signing_wallet, coin, direction, abs(lamports) * 1e-9 AS sol, abs(coin_amount) * 1e-6 AS tok FROM dtrades)
SELECT signing_wallet, coin,
       coalesce(sum(sol) FILTER (WHERE direction = 'B'), 0) AS sol_spent,
       coalesce(sum(sol) FILTER (WHERE direction = 'S'), 0) AS sol_received,
       coalesce(sum(sol) FILTER (WHERE direction = 'S'), 0) - coalesce(sum(sol) FILTER (WHERE direction = 'B'), 0) AS net_sol,
       coalesce(sum(tok) FILTER (WHERE direction = 'B'), 0) AS tokens_bought,
       coalesce(sum(tok) FILTER (WHERE direction = 'S'), 0) AS tokens_sold,
       count(*) AS trades
FROM t GROUP BY signing_wallet, coin
