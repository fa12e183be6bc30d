WITH ${priced}
SELECT ${price_key}, price / lag(price) OVER w AS jump_ratio,
    (arrival_date - lag(arrival_date) OVER w)::INTEGER AS gap_days,
    price / median(price) OVER (PARTITION BY ${series}) AS series_ratio,
    price / median(price) OVER (PARTITION BY commodity_code, arrival_date) AS peer_ratio,
    (max_price - min_price)::DOUBLE / price AS range_ratio
FROM priced WINDOW w AS (PARTITION BY ${series} ORDER BY arrival_date)
