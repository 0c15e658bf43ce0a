WITH {enriched_rows}
SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS block_date_utc, count(*) AS rows,
       count(*) FILTER (WHERE provided_gas_fee IS NULL) AS no_budget, avg(abs(fee) * 1e-9) AS avg_fee_sol,
       max(abs(fee) * 1e-9) AS max_fee_sol, avg(provided_gas_fee) AS avg_gas_price,
       avg(CASE WHEN provided_gas_limit > 0 THEN consumed_gas / provided_gas_limit END) AS avg_use
FROM dtrades GROUP BY 1
