${strict_records},
judged AS (
    SELECT feed_name, offset_start, src_offset, ${price_key}, commodity, grade, ${prices},
        src_offset = min(src_offset) OVER (PARTITION BY feed_name, offset_start, ${price_key}) AS survives,
        lost_price_key <> [] OR survives AND problems <> [] AS fails
    FROM strict
),
verdicts AS (
    SELECT feed_name, offset_start, limit_used, total, record_count,
        min(src_offset) FILTER (fails) AS bad_offset, count(*) FILTER (survives) AS survivor_count
    FROM good_pages LEFT JOIN judged USING (feed_name, offset_start) GROUP BY ALL
),
starts AS (
    SELECT feed_name, coalesce(last_offset, 0) AS start_offset, total_records
    FROM (SELECT DISTINCT feed_name FROM feed_pages)
    FULL JOIN (SELECT * FROM ingest_cursor WHERE ingest_mode = 'strict') USING (feed_name)
),
walk AS (
    SELECT feed_name, start_offset AS offset_start FROM starts
    UNION ALL
    SELECT feed_name, offset_start + record_count FROM walk JOIN verdicts USING (feed_name, offset_start)
    WHERE record_count > 0 AND bad_offset IS NULL
),
applied AS (
    SELECT *, row_number() OVER (ORDER BY feed_name, offset_start) + coalesce(
        greatest((SELECT max(batch_id) FROM ingest_audit), (SELECT max(batch_id) FROM bronze_prices)), 0
    ) AS batch_id
    FROM walk JOIN verdicts USING (feed_name, offset_start) WHERE record_count > 0 AND bad_offset IS NULL
),
bronze AS (
    SELECT ${price_key},
        first(commodity ORDER BY batch_id) AS commodity, first(grade ORDER BY batch_id) AS grade,
        last(min_price ORDER BY batch_id) AS min_price, last(max_price ORDER BY batch_id) AS max_price,
        last(modal_price ORDER BY batch_id) AS modal_price, last(feed_name ORDER BY batch_id) AS feed_name,
        last(offset_start ORDER BY batch_id) AS offset_start, max(batch_id) AS batch_id
    FROM (
        SELECT * FROM bronze_prices
        UNION ALL BY NAME
        SELECT judged.*, batch_id FROM judged JOIN applied USING (feed_name, offset_start) WHERE survives
    )
    GROUP BY ALL
)
