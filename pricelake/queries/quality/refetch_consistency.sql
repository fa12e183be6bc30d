WITH ${pages},
versions AS (
    SELECT fetch_id, feed_name, offset_start, record_count::INTEGER AS records,
        list_transform(
            coalesce(json_extract(doc, '$.records[*]'), []),
            lambda element: list_transform(${wire_fields}, lambda name: json_extract_string(element, '$.' || name))
        ) AS content
    FROM fetches WHERE good
),
compared AS (
    SELECT again.fetch_id, feed_name, offset_start, page.fetch_id AS page_fetch_id, page.records AS page_records,
        again.records AS refetched_records,
        len([
            i FOR i IN generate_series(1, least(page.records, again.records))
            IF page.content[i] IS DISTINCT FROM again.content[i]
        ])::INTEGER AS changed_records
    FROM (FROM versions SEMI JOIN good_pages USING (fetch_id)) page
    JOIN versions again USING (feed_name, offset_start)
    WHERE again.fetch_id > page.fetch_id
)
SELECT *,
    CASE WHEN changed_records > 0 THEN 'changed' WHEN refetched_records > page_records THEN 'grown'
        WHEN refetched_records < page_records THEN 'shrunk' ELSE 'same' END AS finding
FROM compared
