CASE WHEN length(r.state) <= 100 THEN r.state END AS state,
CASE WHEN length(r.district) <= 100 THEN r.district END AS district,
CASE WHEN length(r.market) <= 100 THEN r.market END AS market,
CASE WHEN length(r.commodity) <= 100 THEN r.commodity END AS commodity,
CASE WHEN length(r.variety) <= 100 THEN r.variety END AS variety,
CASE WHEN length(r.grade) <= 100 THEN r.grade END AS grade,
CASE WHEN r.arrival_date NOT LIKE '%/0000%' THEN try_strptime(
    regexp_extract(r.arrival_date, '^[ \t\r\n]*([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})[ \t\r\n]*$', 1), '%d/%m/%Y'
)::DATE END AS arrival_date,
try_cast(regexp_extract(r.commodity_code, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS INTEGER)::BIGINT
    AS commodity_code,
try_cast(regexp_extract(r.min_price, ${price_pattern}, 1) AS DECIMAL(12, 2)) AS min_price,
try_cast(regexp_extract(r.max_price, ${price_pattern}, 1) AS DECIMAL(12, 2)) AS max_price,
try_cast(regexp_extract(r.modal_price, ${price_pattern}, 1) AS DECIMAL(12, 2)) AS modal_price
