SELECT direction, count(*) AS swaps, count(DISTINCT raydium_market_id) AS markets
FROM swaps WHERE direction IS NULL OR direction NOT IN ('B', 'S')
GROUP BY direction
