SELECT * FROM bronze_prices
WHERE COLUMNS(['state', 'district', 'market', 'commodity_code', 'variety', 'arrival_date', 'commodity']) IS NOT NULL
