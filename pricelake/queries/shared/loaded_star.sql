-- The star after a load from the relation bronze. Days added to the calendar let stored facts resolve.
${days},
all_days AS (
    SELECT date_id, full_date FROM dim_date
    UNION ALL
    SELECT strftime(full_date, '%Y%m%d')::BIGINT, full_date FROM days ANTI JOIN dim_date USING (full_date)
),
names AS (
    SELECT commodity_code, commodity_name FROM dim_commodity
    UNION ALL
    SELECT commodity_code, first(commodity ORDER BY arrival_date, commodity)
    FROM bronze ANTI JOIN dim_commodity USING (commodity_code) WHERE commodity IS NOT NULL GROUP BY ALL
),
stored AS (
    SELECT state, district, market_name AS market, commodity_code, variety_name AS variety,
        full_date AS arrival_date, ${prices}, source_batch_id, arrival_id
    FROM fact_prices
    JOIN all_days USING (date_id)
    JOIN dim_market USING (market_sk)
    JOIN dim_commodity USING (commodity_sk)
    JOIN dim_variety USING (variety_sk, commodity_sk)
),
star AS (
    SELECT ${price_key}, commodity_name,
        CASE WHEN s.source_batch_id IS NULL THEN 'inserted' WHEN batch_id > s.source_batch_id THEN 'updated'
            ELSE 'kept' END AS action,
        if(action = 'kept', s.min_price, b.min_price) AS min_price,
        if(action = 'kept', s.max_price, b.max_price) AS max_price,
        if(action = 'kept', s.modal_price, b.modal_price) AS modal_price,
        greatest(s.source_batch_id, batch_id) AS source_batch_id
    FROM bronze b FULL JOIN stored s USING (${price_key}) JOIN names USING (commodity_code)
)
