SELECT market_sk, commodity_sk, variety_sk, date_trunc('week', full_date)::DATE AS week_start,
    first(modal_price ORDER BY full_date) AS open_price, max(modal_price) AS high_price,
    min(modal_price) AS low_price, last(modal_price ORDER BY full_date) AS close_price,
    count(*)::INTEGER AS trading_days, (count(*) FILTER (is_weekend))::INTEGER AS weekend_days
FROM fact_prices JOIN dim_date USING (date_id) WHERE modal_price > 0 GROUP BY ALL
