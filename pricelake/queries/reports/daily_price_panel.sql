WITH ${priced},
days AS (
    SELECT ${series},
        unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY))::DATE AS price_date
    FROM priced GROUP BY ${series}
)
SELECT ${series}, price_date, arrival_date AS source_date,
    CASE WHEN price_date - arrival_date <= 7 THEN modal_price END AS modal_price,
    CASE WHEN price_date = arrival_date THEN 'observed' WHEN price_date - arrival_date <= 7 THEN 'carried'
        ELSE 'missing' END AS fill_kind
FROM days ASOF JOIN (SELECT *, arrival_date AS price_date FROM priced) USING (${series}, price_date)
