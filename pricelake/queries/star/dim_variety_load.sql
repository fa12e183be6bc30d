SELECT commodity_sk, variety_name, bool_and(is_new) AS is_new
FROM (
    SELECT commodity_sk, variety_name, false AS is_new FROM dim_variety
    UNION ALL
    SELECT commodity_sk, variety, true FROM bronze_prices JOIN dim_commodity USING (commodity_code)
)
GROUP BY ALL
