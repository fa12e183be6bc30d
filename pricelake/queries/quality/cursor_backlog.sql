WITH ${pages},
feeds AS (
    SELECT name,
        coalesce((SELECT last_offset FROM ingest_cursor WHERE feed_name = name AND ingest_mode = 'strict'), 0) AS saved,
        coalesce((SELECT arg_max(offset_start + raw_records, batch_id) FROM ingest_audit WHERE feed_name = name), 0)
            AS audited,
        (SELECT arg_max(total, fetch_id) FROM fetches WHERE feed_name = name AND good AND total > 0) AS source_total
    FROM (
        SELECT feed_name AS name FROM ingest_cursor
        UNION SELECT feed_name FROM ingest_audit
        UNION SELECT feed_name FROM feed_pages
    )
)
SELECT name AS feed_name, saved AS last_offset, audited AS audited_offset,
    CASE WHEN saved < audited THEN 'behind' WHEN saved > audited THEN 'ahead' ELSE 'level' END AS cursor_check,
    source_total, CASE WHEN source_total IS NOT NULL THEN greatest(source_total - saved, 0) END AS backlog,
    (SELECT coalesce(sum(record_count), 0) FROM good_pages WHERE feed_name = name AND offset_start >= saved)::BIGINT
        AS landed_records
FROM feeds
