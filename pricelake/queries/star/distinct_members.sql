SELECT DISTINCT 'market' AS dimension, state, district, market FROM bronze_prices
UNION ALL BY NAME
SELECT DISTINCT 'commodity' AS dimension, commodity_code, commodity FROM bronze_prices WHERE commodity IS NOT NULL
