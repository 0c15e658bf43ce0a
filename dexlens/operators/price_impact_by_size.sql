WITH {enriched_rows}
SELECT CASE WHEN sol_amount > 0 THEN CAST(floor(log10(sol_amount)) AS INTEGER) END AS bucket, direction,
       count(*) AS rows, avg(slippage_perc) AS avg_slippage, max(abs(slippage_perc)) AS max_abs_slippage
FROM enriched WHERE slippage_perc IS NOT NULL
GROUP BY 1, 2
