WITH ${strict_records}
SELECT feed_name, offset_start, src_offset, ${price_key}, commodity, grade, ${prices},
    nullif(array_to_string(problems, ','), '') AS problems
FROM strict
