WITH ${priced},
dated AS (SELECT *, max(arrival_date) OVER (PARTITION BY ${series}) AS latest_date FROM priced)
SELECT ${series}, latest_date, arg_max(modal_price, arrival_date) AS latest_price,
    ((SELECT max(arrival_date) FROM priced) - latest_date)::INTEGER AS age_days,
    arg_max(modal_price, arrival_date) FILTER (arrival_date < latest_date) AS previous_price,
    arg_max(modal_price, arrival_date) FILTER (latest_date - arrival_date >= 30) AS month_ago_price,
    latest_price::DOUBLE / month_ago_price::DOUBLE AS month_ratio
FROM dated GROUP BY ${series}, latest_date
