batches AS (
    SELECT offset_start,
        (SELECT coalesce(max(batch_id), 0) FROM ingest_audit) + row_number() OVER (ORDER BY offset_start) AS batch_id
    FROM (SELECT DISTINCT offset_start FROM feed_records)
)
