WITH {enriched_rows}
SELECT minute, count(*) AS trades FROM prepared
WHERE minute NOT IN (SELECT minute FROM prices)
GROUP BY minute
