WITH owned AS (
    SELECT batch_id, count(*) AS n, min(arrival_date) AS first_date, max(arrival_date) AS last_date
    FROM bronze_prices GROUP BY ALL
)
SELECT batch_id, feed_name, offset_start, ingested_records, coalesce(n, 0) AS live_rows, first_date, last_date,
    CASE WHEN feed_name IS NULL THEN 'unaudited'
        WHEN raw_records <> duplicate_records + ingested_records THEN 'unbalanced'
        WHEN batch_id < max(batch_id) OVER (PARTITION BY feed_name, offset_start) THEN 'replayed'
        WHEN live_rows > ingested_records THEN 'excess'
        WHEN live_rows < ingested_records THEN 'overwritten'
        ELSE 'intact' END AS finding
FROM ingest_audit FULL JOIN owned USING (batch_id)
