WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content,
        regexp_extract_all(
            content, '(?i)(password|passwd|secret|token|api_?key)["'']?\x20*[:=]\x20*["'']?([A-Za-z0-9+/_.=-]+)', 2
        ) AS assigned
    FROM documents
)
SELECT doc_id,
    len(list_filter(assigned, lambda secret: length(secret) >= 6)) AS n_assign,
    len(list_filter(regexp_extract_all(content, 'AKIA[A-Z0-9]+'), lambda secret: length(secret) >= 20)) AS n_access,
    len(list_filter(regexp_extract_all(content, '[0-9a-f]+'), lambda secret: length(secret) >= 24)) AS n_hex
FROM texts
