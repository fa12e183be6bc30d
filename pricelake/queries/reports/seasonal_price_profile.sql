WITH ${priced},
relative_prices AS (
    SELECT commodity_code, month(arrival_date)::INTEGER AS month_num,
        ln(price) - avg(ln(price)) OVER (PARTITION BY ${series}) AS log_relative,
        count(*) OVER (PARTITION BY commodity_code) AS code_rows
    FROM priced
)
SELECT commodity_code, month_num, count(*) AS price_rows, count(*) / max(code_rows) AS report_share,
    exp(avg(log_relative)) AS seasonal_factor
FROM relative_prices GROUP BY ALL
