WITH ${records},
rules(column_name, rule) AS (
    SELECT unnest(['state', 'district', 'market', 'variety', 'arrival_date', 'commodity_code']), 'not_null'
    UNION ALL SELECT unnest(['state', 'district', 'market', 'commodity', 'variety', 'grade']), 'max_length'
    UNION ALL SELECT unnest(['arrival_date', 'commodity_code', 'min_price', 'max_price', 'modal_price']), 'valid_type'
),
breaches AS (SELECT src_offset, unnest([f FOR f IN fields IF f.lost], recursive := true) FROM typed)
SELECT column_name, rule, (SELECT count(*) FROM raw) AS checked_records, count(src_offset) AS violations,
    min(src_offset) AS first_offset
FROM rules LEFT JOIN breaches ON name = column_name AND (text IS NULL) = (rule = 'not_null')
GROUP BY column_name, rule
