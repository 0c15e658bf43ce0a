WITH {enriched_rows}
SELECT transaction_id, count(*) AS copies FROM enriched GROUP BY transaction_id HAVING count(*) > 1
