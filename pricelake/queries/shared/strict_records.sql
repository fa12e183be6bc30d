${page_records},
strict AS (
    SELECT *, list_filter(list_transform(fields, lambda f, i: f.name || CASE
        WHEN NOT list_contains(coalesce(json_keys(element), []), (${wire_fields})[i]) THEN ':absent'
        WHEN f.name IN invalid THEN ':invalid'
        WHEN f.name IN lost_price_key THEN ':null'
    END), lambda problem: problem IS NOT NULL) AS problems
    FROM typed
)
