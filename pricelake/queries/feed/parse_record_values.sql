WITH ${records}
SELECT src_offset, arrival_date, commodity_code, ${prices},
    len(list_intersect(invalid, ['arrival_date', 'commodity_code', 'min_price', 'max_price', 'modal_price']))::INTEGER
        AS invalid_values
FROM typed
