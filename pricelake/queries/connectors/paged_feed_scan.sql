WITH RECURSIVE ${pages},
tries AS (SELECT *, row_number() OVER (PARTITION BY feed_name, offset_start ORDER BY fetch_id) AS attempt FROM fetches),
answers AS (
    SELECT feed_name, offset_start, attempt, fetch_id, total, if(good, record_count, 0) AS delivered,
        CASE WHEN NOT good THEN 'refused' WHEN record_count = 0 THEN 'empty' ELSE 'ok' END AS outcome
    FROM tries WHERE attempt <= 5 AND http_status IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY feed_name, offset_start)
),
scan(feed_name, offset_start, first_total) AS (
    SELECT feed_name, min(offset_start), NULL::BIGINT FROM feed_pages GROUP BY feed_name
    UNION ALL
    SELECT feed_name, offset_start + delivered, coalesce(first_total, total)
    FROM scan JOIN answers USING (feed_name, offset_start)
    WHERE outcome = 'ok' AND coalesce(first_total, total) NOT BETWEEN 1 AND offset_start + delivered
)
SELECT feed_name, offset_start, coalesce(attempt, 5)::INTEGER AS attempts, coalesce(outcome, 'unanswered') AS outcome,
    fetch_id, coalesce(delivered, 0) AS record_count
FROM scan LEFT JOIN answers USING (feed_name, offset_start)
