WITH covered AS (
    SELECT feed_name, place, count(*) AS reads
    FROM (SELECT feed_name, unnest(range(offset_start, offset_start + raw_records)) AS place FROM ingest_audit)
    GROUP BY ALL
),
runs AS (
    SELECT feed_name, lag(place) OVER (PARTITION BY feed_name ORDER BY place) + 1 AS first_offset,
        place - 1 AS last_offset, 'skipped' AS kind, 0 AS max_reads
    FROM covered QUALIFY first_offset <= last_offset
    UNION ALL
    SELECT feed_name, min(place), max(place), 'reread', max(reads)
    FROM (
        SELECT *, place - row_number() OVER (PARTITION BY feed_name ORDER BY place) AS run
        FROM covered WHERE reads > 1
    )
    GROUP BY feed_name, run
)
SELECT feed_name, first_offset, last_offset, kind, last_offset - first_offset + 1 AS record_count, max_reads FROM runs
