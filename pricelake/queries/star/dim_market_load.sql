SELECT state, district, market_name, bool_and(is_new) AS is_new
FROM (
    SELECT state, district, market_name, false AS is_new FROM dim_market
    UNION ALL
    SELECT state, district, market, true FROM bronze_prices
)
GROUP BY ALL
