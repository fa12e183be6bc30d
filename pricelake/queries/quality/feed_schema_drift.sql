WITH ${page_records},
names AS (
    SELECT feed_name, offset_start, element,
        unnest(list_distinct(json_keys(element) || ${wire_fields})) AS field_name
    FROM elements WHERE json_type(element) = 'OBJECT'
),
kinds AS (SELECT *, json_type(element, '/' || field_name) AS kind FROM names)
SELECT feed_name, field_name,
    CASE WHEN kind IS NULL THEN 'absent' WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
    list_contains(${wire_fields}, field_name) AS expected, count(*) AS record_count, min(offset_start) AS first_page
FROM kinds GROUP BY ALL
