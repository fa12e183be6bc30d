WITH RECURSIVE ${lenient_records},
walk AS (
    SELECT feed_name, coalesce(last_offset, 0) AS offset_start
    FROM (SELECT DISTINCT feed_name FROM feed_pages)
    LEFT JOIN (SELECT * FROM ingest_cursor WHERE ingest_mode = 'lenient') USING (feed_name)
    UNION ALL
    SELECT feed_name, offset_start + record_count FROM walk JOIN good_pages USING (feed_name, offset_start)
    WHERE record_count > 0
),
versions AS (
    SELECT ${name_key}, commodity_code, grade, ${prices}, 0 AS turn FROM bronze_prices_lenient
    UNION ALL
    SELECT ${name_key}, commodity_code, grade, ${prices}, row_number() OVER (ORDER BY feed_name, src_offset)
    FROM lenient JOIN walk USING (feed_name, offset_start) WHERE bad_if_lenient = []
)
SELECT ${name_key}, first(commodity_code ORDER BY turn) AS commodity_code, first(grade ORDER BY turn) AS grade,
    last(min_price ORDER BY turn) AS min_price, last(max_price ORDER BY turn) AS max_price,
    last(modal_price ORDER BY turn) AS modal_price, max(turn) > 0 AS written
FROM versions GROUP BY ALL
