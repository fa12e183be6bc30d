WITH counts AS (
    SELECT column_name, value, count(*) AS n
    FROM (SELECT DISTINCT * FROM feed_records) UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (${price_key}, commodity, grade, ${prices})
    )
    GROUP BY ALL
    UNION ALL
    SELECT lower(unnest(${wire_fields})), NULL, 0
)
SELECT column_name, sum(n)::BIGINT AS record_count, (sum(n) FILTER (value IS NULL))::BIGINT AS null_count,
    coalesce(sum(n) FILTER (regexp_full_match(value, '[ \t\r\n]*')), 0)::BIGINT AS blank_count,
    count(value) AS distinct_count, max(length(value))::INTEGER AS max_length,
    first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts GROUP BY ALL
