-- Types the struct r of the relation raw, and lists what became of each field.
parsed AS (SELECT *, ${typed_fields} FROM raw),
typed AS (
    SELECT *, [
        {name: 'state', text: r.state, lost: state IS NULL},
        {name: 'district', text: r.district, lost: district IS NULL},
        {name: 'market', text: r.market, lost: market IS NULL},
        {name: 'commodity', text: r.commodity, lost: commodity IS NULL},
        {name: 'variety', text: r.variety, lost: variety IS NULL},
        {name: 'grade', text: r.grade, lost: grade IS NULL},
        {name: 'arrival_date', text: r.arrival_date, lost: arrival_date IS NULL},
        {name: 'min_price', text: r.min_price, lost: min_price IS NULL},
        {name: 'max_price', text: r.max_price, lost: max_price IS NULL},
        {name: 'modal_price', text: r.modal_price, lost: modal_price IS NULL},
        {name: 'commodity_code', text: r.commodity_code, lost: commodity_code IS NULL}
    ] AS fields,
    ['state', 'district', 'market', 'commodity_code', 'variety', 'arrival_date'] AS price_key,
    ['state', 'district', 'market', 'commodity', 'variety', 'arrival_date'] AS name_key,
    [f.name FOR f IN fields IF f.lost AND f.text IS NOT NULL] AS invalid,
    [f.name FOR f IN fields IF f.lost AND (f.text <> '' OR f.text = '' AND f.name NOT LIKE '%price')]
        AS invalid_if_lenient,
    [f.name FOR f IN fields IF f.lost AND f.name IN price_key] AS lost_price_key,
    [f.name FOR f IN fields IF f.lost AND (f.name IN name_key OR f.name IN invalid_if_lenient)] AS bad_if_lenient
    FROM parsed
)
