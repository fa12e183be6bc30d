WITH ${pages}
SELECT feed_name, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS requests,
    count(*) FILTER (http_status IS NULL) AS unanswered, count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status >= 400 AND http_status <> 429) AS http_errors,
    count(*) FILTER (good) AS good_fetches, count(*) FILTER (http_status < 400 AND NOT good) AS bad_bodies,
    coalesce(sum(record_count) FILTER (good), 0)::BIGINT AS record_count
FROM fetches GROUP BY ALL
