WITH ${records}
SELECT v.src_offset, offset_start, s.src_offset AS kept_offset, ${price_key},
    v.grade IS DISTINCT FROM s.grade AS grade_differs,
    [v.min_price, v.max_price, v.modal_price] IS DISTINCT FROM [s.min_price, s.max_price, s.modal_price]
        AS prices_differ
FROM valid v JOIN survivors s USING (offset_start, ${price_key})
WHERE v.src_offset <> s.src_offset
