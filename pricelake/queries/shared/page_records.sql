${pages},
elements AS (
    SELECT feed_name, offset_start, fetch_id, offset_start + unnest(range(record_count)) AS src_offset,
        unnest(json_extract(doc, '$.records[*]')) AS element
    FROM good_pages WHERE record_count > 0
),
raw AS (
    SELECT *, {
        state: element ->> '$.State', district: element ->> '$.District', market: element ->> '$.Market',
        commodity: element ->> '$.Commodity', variety: element ->> '$.Variety', grade: element ->> '$.Grade',
        arrival_date: element ->> '$.Arrival_Date', min_price: element ->> '$.Min_Price',
        max_price: element ->> '$.Max_Price', modal_price: element ->> '$.Modal_Price',
        commodity_code: element ->> '$.Commodity_Code'
    } AS r
    FROM elements
),
${typing}
