WITH {enriched_rows},
p AS (
  SELECT *, CASE WHEN mev_type = 'B' THEN back_sol - front_sol ELSE front_sol - back_sol END AS gross_sol,
         front_fee + back_fee AS fees_sol
  FROM sandwich
)
SELECT raydium_market_id, slot, victim_tx_idx, victim_signature, mev_type, attacker_wallet, gross_sol, fees_sol,
       gross_sol - fees_sol AS net_sol, (gross_sol - fees_sol) * victim_sol_price AS net_usdt, victim_usdt
FROM p
