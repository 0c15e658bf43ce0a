WITH {enriched_rows}
SELECT block_date_utc,
       CASE WHEN mev_transactio_flg = 1 THEN 'leg' WHEN mev_victim_flg = 1 THEN 'victim' ELSE 'other' END AS "group",
       count(*) AS rows, avg(fee) AS avg_fee, avg(provided_gas_fee) AS avg_gas_price,
       count(provided_gas_fee) AS priced_rows, max(fee) AS max_fee
FROM enriched GROUP BY 1, 2
