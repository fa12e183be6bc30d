WITH ${upserted_bronze},
batches AS (
    SELECT offset_start, row_number() OVER (ORDER BY offset_start) + coalesce(
        greatest((SELECT max(batch_id) FROM ingest_audit), (SELECT max(batch_id) FROM bronze_prices)), 0
    ) AS batch_id
    FROM (SELECT DISTINCT offset_start FROM feed_records)
),
bronze AS (
    SELECT ${price_key}, commodity, ${prices}, coalesce(batch_id, stored_batch) AS batch_id
    FROM upserted LEFT JOIN batches ON offset_start = last_page
),
${loaded_star}
SELECT ${price_key}, ${prices}, source_batch_id FROM star
