WITH ${priced},
steps AS (
    SELECT state, commodity_code, month_start, ln(price / lag(price) OVER w) AS step
    FROM priced
    WINDOW w AS (PARTITION BY ${series} ORDER BY arrival_date)
    QUALIFY arrival_date - lag(arrival_date) OVER w <= 7
)
SELECT state, commodity_code, month_start, count(*) AS moves, count(*) FILTER (step > 0) AS rises,
    count(*) FILTER (step < 0) AS falls, if(stddev_samp(step) < 1e-9, 0, stddev_samp(step)) AS volatility,
    max(abs(step)) AS largest_move
FROM steps GROUP BY ALL HAVING count(*) > 1
