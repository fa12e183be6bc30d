WITH codes AS (
    SELECT commodity, any_value(commodity_code) AS sole_code
    FROM (
        SELECT commodity, commodity_code FROM bronze_prices
        UNION SELECT commodity, commodity_code FROM bronze_prices_lenient
        UNION SELECT commodity_name, commodity_code FROM dim_commodity
    )
    GROUP BY commodity HAVING count(commodity_code) = 1
),
coded AS (
    SELECT * REPLACE (coalesce(commodity_code, sole_code) AS commodity_code)
    FROM bronze_prices_lenient LEFT JOIN codes USING (commodity)
),
judged AS (
    SELECT coded.*, CASE WHEN commodity_code IS NULL THEN 'no_code' WHEN batch_id IS NOT NULL THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY ${price_key} ORDER BY ingested_at DESC, coded.commodity) = 1
        THEN 'migrated' ELSE 'superseded' END AS outcome
    FROM coded LEFT JOIN bronze_prices USING (${price_key})
),
bronze AS (
    SELECT ${price_key}, commodity, grade, ${prices}, batch_id FROM bronze_prices
    UNION ALL
    SELECT ${price_key}, commodity, grade, ${prices},
        1 + coalesce(greatest((SELECT max(batch_id) FROM ingest_audit), (SELECT max(batch_id) FROM bronze_prices)), 0)
    FROM judged WHERE outcome = 'migrated'
)
SELECT state, district, market, j.commodity, variety, arrival_date, commodity_code, outcome,
    b.commodity AS bronze_commodity, b.grade, b.min_price, b.max_price, b.modal_price, batch_id
FROM judged j LEFT JOIN bronze b USING (${price_key})
