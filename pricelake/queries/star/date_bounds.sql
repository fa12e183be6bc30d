SELECT min(arrival_date) AS first_date, max(arrival_date) AS last_date FROM bronze_prices
