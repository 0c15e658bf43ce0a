WITH {enriched_rows}
SELECT signing_wallet, count(*) AS rows, count(DISTINCT coin) AS coins, count(DISTINCT raydium_market_id) AS markets,
       min(block_time_utc) AS first_time, max(block_time_utc) AS last_time, sum(sol_amount) AS sol_volume,
       CAST(sum(mev_victim_flg) AS BIGINT) AS victim_rows, CAST(sum(mev_transactio_flg) AS BIGINT) AS leg_rows
FROM enriched GROUP BY signing_wallet
