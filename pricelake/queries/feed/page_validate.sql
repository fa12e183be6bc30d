WITH ${pages}
SELECT fetch_id, feed_name, offset_start,
    CASE WHEN http_status IS NULL THEN 'unanswered' WHEN http_status >= 400 THEN 'http_error'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json' WHEN NOT good THEN 'api_error'
        WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS outcome,
    CASE WHEN good THEN total END AS total,
    CASE WHEN good THEN record_count END AS record_count,
    CASE WHEN outcome = 'api_error'
        THEN if(json_type(doc, '$.message') = 'VARCHAR', doc ->> '$.message', 'Unknown error') END AS message
FROM fetches
