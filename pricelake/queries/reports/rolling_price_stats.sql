WITH ${priced}
SELECT ${price_key}, modal_price, avg(price) OVER week AS avg_7d, avg(price) OVER month AS avg_30d,
    (count(*) OVER month)::INTEGER AS rows_30d, min(modal_price) OVER month AS low_30d,
    max(modal_price) OVER month AS high_30d
FROM priced
WINDOW week AS (PARTITION BY ${series} ORDER BY arrival_date RANGE INTERVAL 6 DAY PRECEDING),
    month AS (PARTITION BY ${series} ORDER BY arrival_date RANGE INTERVAL 29 DAY PRECEDING)
