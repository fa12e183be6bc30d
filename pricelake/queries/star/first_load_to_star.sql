WITH ${current_records},
names AS (
    SELECT commodity_code, first(commodity ORDER BY arrival_date, commodity) AS commodity_name
    FROM current_prices WHERE commodity IS NOT NULL GROUP BY ALL
)
SELECT ${price_key}, commodity_name, strftime(arrival_date, '%Y%m%d')::BIGINT AS date_id, ${prices},
    last_page AS offset_start
FROM current_prices JOIN names USING (commodity_code)
