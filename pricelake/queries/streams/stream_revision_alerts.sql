WITH ${records}
SELECT src_offset, offset_start, ${price_key},
    if(row_number() OVER w = 1, b.modal_price, lag(s.modal_price) OVER w) AS old_price, s.modal_price AS new_price
FROM survivors s LEFT JOIN bronze_prices b USING (${price_key})
WINDOW w AS (PARTITION BY ${price_key} ORDER BY offset_start)
QUALIFY old_price > 0 AND 5 * abs(new_price - old_price) > old_price
