WITH ${facts},
medians AS (
    SELECT commodity_code, date_trunc('month', arrival_date)::DATE AS month_start, state, district,
        market AS market_name, median(modal_price::DECIMAL(13, 3)) AS median_price, count(*) AS fact_rows
    FROM facts WHERE modal_price > 0 GROUP BY ALL
)
SELECT commodity_code, month_start, (row_number() OVER (
        PARTITION BY commodity_code, month_start ORDER BY median_price, state, district, market_name
    ))::INTEGER AS price_rank,
    state, district, market_name, median_price, fact_rows
FROM medians QUALIFY price_rank <= 5
