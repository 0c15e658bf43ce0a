WITH {enriched_rows}
SELECT CAST(minute AS DATE) AS day, arg_min(sol_price, minute) AS open, max(sol_price) AS high, min(sol_price) AS low,
       arg_max(sol_price, minute) AS close, count(*) AS minutes, 1440 - count(*) AS missing
FROM prices GROUP BY 1
