WITH ${current_records},
usable AS (SELECT *, CASE WHEN modal_price > 0 THEN modal_price END AS price FROM current_prices)
SELECT commodity_code, arrival_date, count(*) AS price_keys, count(price) AS priced_keys,
    avg(price)::DOUBLE AS avg_modal_price, min(price) AS low_modal_price, max(price) AS high_modal_price
FROM usable GROUP BY ALL
