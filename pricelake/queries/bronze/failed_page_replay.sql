WITH RECURSIVE ${strict_ingest},
ends AS (SELECT feed_name, max(offset_start) AS last_offset, count(*) - 1 AS pages_applied FROM walk GROUP BY ALL)
SELECT s.feed_name, start_offset, last_offset, coalesce(opening.total, total_records) AS total_records, pages_applied,
    CASE WHEN stop.record_count IS NULL THEN 'missing' WHEN stop.record_count = 0 THEN 'empty' ELSE 'failing' END
        AS stop_reason,
    stop.bad_offset
FROM starts s
JOIN ends USING (feed_name)
LEFT JOIN applied opening ON opening.feed_name = s.feed_name AND opening.offset_start = start_offset
LEFT JOIN verdicts stop ON stop.feed_name = s.feed_name AND stop.offset_start = last_offset
