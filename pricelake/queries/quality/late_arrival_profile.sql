WITH ${records},
delays AS (
    SELECT state, arrival_date, (received_at AT TIME ZONE 'UTC')::DATE - arrival_date AS delay, batch_id
    FROM valid LEFT JOIN bronze_prices USING (${price_key})
)
SELECT state, date_trunc('month', arrival_date)::DATE AS month_start, count(*) AS record_count,
    count(*) FILTER (delay > 7) AS late_records, count(batch_id) AS stored_key_records,
    median(delay::DOUBLE) AS median_delay, max(delay)::INTEGER AS max_delay
FROM delays GROUP BY ALL
