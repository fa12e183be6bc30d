WITH ${records}, ${record_batches},
counts AS (
    SELECT offset_start, max(limit_used) AS limit_used, count(*) AS raw_records,
        count(*) FILTER (src_offset IN (SELECT src_offset FROM valid)) AS valid_records,
        count(*) FILTER (src_offset IN (SELECT src_offset FROM survivors)) AS ingested_records,
        max(received_at) AT TIME ZONE 'UTC' AS ingested_at
    FROM raw GROUP BY offset_start
)
SELECT offset_start, batch_id, limit_used, raw_records, raw_records - valid_records AS rejected_records,
    valid_records - ingested_records AS duplicate_records, ingested_records, ingested_at
FROM counts JOIN batches USING (offset_start)
