WITH RECURSIVE ${strict_ingest}
SELECT * FROM bronze
