WITH ${records},
mended AS (
    SELECT src_offset,
        array_to_string([f.name FOR f IN fields IF f.name IN invalid OR f.name IN lost_price_key], ',')
            AS repaired_fields,
        [
            CASE WHEN regexp_full_match(text, '[1-9]\d{0,2}(,\d{2,3}){0,3},\d{3}(\.\d+)?') THEN replace(text, ',', '')
                WHEN lower(text) NOT IN ('', '-', 'na', 'n/a', 'nan', 'nr') THEN text END
            FOR text IN [trim(sent, E' \t\r\n') FOR sent IN [r.min_price, r.max_price, r.modal_price]]
        ] AS quotes,
        {
            state: r.state, district: r.district, market: r.market, commodity: r.commodity, variety: r.variety,
            grade: r.grade, min_price: quotes[1], max_price: quotes[2], modal_price: quotes[3],
            arrival_date: regexp_replace(trim(r.arrival_date, E' \t\r\n'), '^(\d{4})-(\d\d)-(\d\d)$', '\3/\2/\1'),
            commodity_code: regexp_replace(trim(r.commodity_code, E' \t\r\n'), '^(\d+)\.0+$', '\1')
        } AS repaired
    FROM typed ANTI JOIN valid USING (src_offset)
),
retyped AS (SELECT *, ${typed_fields} FROM (SELECT src_offset, repaired_fields, repaired AS r FROM mended))
SELECT ${price_key}, commodity, grade, ${prices}, src_offset, repaired_fields
FROM retyped ANTI JOIN bronze_prices USING (${price_key}) ANTI JOIN valid USING (${price_key})
WHERE list_count([state, district, market, variety, commodity_code::VARCHAR, arrival_date::VARCHAR]) = 6
    AND list_count([commodity, grade]) = list_count([r.commodity, r.grade])
    AND list_count([${prices}]) = list_count([r.min_price, r.max_price, r.modal_price])
QUALIFY src_offset = min(src_offset) OVER (PARTITION BY ${price_key})
