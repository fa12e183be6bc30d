WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(content, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), places AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), passages AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS passage
    FROM places QUALIFY place + 7 <= n_words
), repeated AS (
    SELECT doc_id, place FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(place, place + 8)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_covered, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
