WITH ${pages},
landed AS (SELECT feed_name, offset_start + unnest(range(record_count)) AS place FROM good_pages),
feeds AS (
    SELECT feed_name, coalesce(any_value(last_offset), 0) AS resume_at,
        coalesce(arg_max(total, fetch_id) FILTER (good AND total > 0), any_value(total_records)) AS total
    FROM fetches FULL JOIN (FROM ingest_cursor WHERE ingest_mode = 'strict') USING (feed_name)
    GROUP BY ALL
),
marks AS (
    SELECT feed_name, place FROM landed JOIN feeds USING (feed_name) WHERE place >= resume_at
    UNION SELECT feed_name, resume_at - 1 FROM feeds
    UNION SELECT feed_name, total FROM feeds WHERE total >= resume_at
        AND NOT EXISTS (FROM landed WHERE landed.feed_name = feeds.feed_name AND place > total)
)
SELECT feed_name, place + 1 AS first_offset,
    lead(place) OVER (PARTITION BY feed_name ORDER BY place) - 1 AS last_offset,
    last_offset - place AS record_count
FROM marks QUALIFY record_count > 0
