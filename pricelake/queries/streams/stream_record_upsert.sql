WITH ${current_records}
SELECT * FROM current_prices
