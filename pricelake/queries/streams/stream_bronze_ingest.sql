WITH RECURSIVE ${strict_ingest}
SELECT * EXCLUDE (batch_id) FROM bronze
