SELECT state, commodity_code, variety, arrival_date, count(*) AS markets,
    first(district ORDER BY modal_price, district, market) AS low_district,
    first(market ORDER BY modal_price, district, market) AS low_market, min(modal_price) AS low_price,
    first(district ORDER BY modal_price DESC, district, market) AS high_district,
    first(market ORDER BY modal_price DESC, district, market) AS high_market, max(modal_price) AS high_price,
    (high_price - low_price)::DECIMAL(12, 2) AS spread, high_price::DOUBLE / low_price::DOUBLE AS spread_ratio
FROM bronze_prices WHERE modal_price > 0
GROUP BY state, commodity_code, variety, arrival_date HAVING count(*) > 1
