SELECT commodity_code, commodity_name, false AS is_new FROM dim_commodity
UNION ALL
SELECT commodity_code, first(commodity ORDER BY arrival_date, commodity), true
FROM bronze_prices ANTI JOIN dim_commodity USING (commodity_code)
WHERE commodity IS NOT NULL GROUP BY commodity_code
