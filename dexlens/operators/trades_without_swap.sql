WITH {enriched_rows},
orphan AS (
  SELECT * FROM dtrades t
  WHERE NOT EXISTS (SELECT 1 FROM norm n WHERE n.signature = t.signature AND n.coin = t.coin AND n.direction = t.direction)
),
covered AS (
  SELECT t.*, t.signature IN (SELECT signature FROM swaps WHERE signature IS NOT NULL) AS has_swap FROM dtrades t
)
SELECT o.signature, o.coin, o.direction, o.slot, o.tx_idx, o.block_time AT TIME ZONE 'UTC' AS block_time,
       EXISTS (
         SELECT 1 FROM covered c
         WHERE c.slot = o.slot AND c.has_swap
           AND (c.block_time, c.signature, c.signing_wallet, c.coin, c.direction, c.slot, c.tx_idx, c.coin_amount,
                c.lamports, c.provided_gas_fee, c.provided_gas_limit, c.fee, c.consumed_gas)
               IS DISTINCT FROM
               (o.block_time, o.signature, o.signing_wallet, o.coin, o.direction, o.slot, o.tx_idx, o.coin_amount,
                o.lamports, o.provided_gas_fee, o.provided_gas_limit, o.fee, o.consumed_gas)
       ) AS slot_has_swaps
FROM orphan o
