WITH RECURSIVE names AS (
    SELECT * FROM (
        SELECT commodity_code AS code, commodity AS name FROM bronze_prices
        UNION SELECT commodity_code, commodity FROM bronze_prices_lenient
        UNION SELECT commodity_code, commodity_name FROM dim_commodity
    )
    WHERE code IS NOT NULL AND name IS NOT NULL
),
reach(origin, code) AS (
    SELECT code, code FROM names
    UNION
    SELECT origin, other.code FROM reach JOIN names own USING (code) JOIN names other USING (name)
)
SELECT origin AS commodity_code, count(*) FILTER (code = origin) AS name_count, min(code) AS group_code,
    count(DISTINCT code) AS group_codes, count(DISTINCT name) AS group_names
FROM reach JOIN names USING (code) GROUP BY origin
