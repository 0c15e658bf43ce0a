WITH {enriched_rows}
SELECT minute, sol_price FROM prices
