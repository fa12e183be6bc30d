WITH ${records}
SELECT ${price_key}, count(*) AS row_count, count(DISTINCT src_offset) AS record_count,
    count(DISTINCT offset_start) AS page_count, count(DISTINCT grade) AS grade_count,
    min(src_offset) AS first_offset, max(src_offset) AS last_offset
FROM valid JOIN (SELECT src_offset FROM feed_records) USING (src_offset)
GROUP BY ALL HAVING count(*) > 1
