facts AS (
    SELECT f.*, state, district, market_name AS market, commodity_code, variety_name AS variety,
        full_date AS arrival_date, commodity_name, year_num, quarter_num
    FROM fact_prices f
    JOIN dim_date USING (date_id)
    JOIN dim_market USING (market_sk)
    JOIN dim_commodity USING (commodity_sk)
    JOIN dim_variety USING (variety_sk, commodity_sk)
)
