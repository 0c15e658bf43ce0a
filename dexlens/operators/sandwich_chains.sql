-- Sandwiches are linked when one's back leg is the next one's front leg; chains are
-- the connected runs, found by numbering runs of victims two rows apart.
WITH {enriched_rows},
marked AS (
  SELECT s.*, CASE WHEN EXISTS (
      SELECT 1 FROM sandwich s2 WHERE s2.raydium_market_id = s.raydium_market_id AND s2.back_id = s.front_id
    ) THEN 0 ELSE 1 END AS starts
  FROM sandwich s
),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY raydium_market_id ORDER BY victim_pos) AS chain FROM marked
)
SELECT raydium_market_id, min(slot) AS slot, min(victim_tx_idx) - 1 AS first_tx_idx, max(victim_tx_idx) + 1 AS last_tx_idx,
       count(*) AS sandwiches, min(attacker_wallet) AS attacker_wallet,
       string_agg(mev_type, ',' ORDER BY victim_tx_idx) AS types
FROM numbered
GROUP BY raydium_market_id, chain
HAVING count(*) >= 2
