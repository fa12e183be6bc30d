WITH ${records},
entries AS (
    SELECT ${price_key}, ${prices}, offset_start AS from_offset FROM survivors
    UNION ALL
    SELECT ${price_key}, ${prices}, NULL FROM bronze_prices
),
versions AS (
    SELECT * FROM entries
    QUALIFY [${prices}] IS DISTINCT FROM
        lag([${prices}]) OVER (PARTITION BY ${price_key} ORDER BY from_offset NULLS FIRST)
)
SELECT ${price_key}, (row_number() OVER w)::INTEGER AS version_no, ${prices}, from_offset,
    lead(from_offset) OVER w AS to_offset
FROM versions
WINDOW w AS (PARTITION BY ${price_key} ORDER BY from_offset NULLS FIRST)
QUALIFY count(*) OVER (PARTITION BY ${price_key}) > 1
