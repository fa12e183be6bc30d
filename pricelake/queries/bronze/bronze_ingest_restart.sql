WITH RECURSIVE ${strict_ingest}
SELECT feed_name, offset_start, batch_id, limit_used, record_count AS raw_records,
    record_count - survivor_count AS duplicate_records, survivor_count AS ingested_records
FROM applied
