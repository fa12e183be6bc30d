WITH ${facts}
SELECT commodity_code, year_num, quarter_num,
    CASE grouping(state, district, market) WHEN 0 THEN 'market' WHEN 1 THEN 'district' WHEN 3 THEN 'state'
        ELSE 'nation' END AS geo_level,
    state, district, market AS market_name, commodity_name, count(*) AS fact_rows,
    count(DISTINCT market_sk) AS markets, avg(modal_price)::DOUBLE AS avg_modal_price,
    min(modal_price) AS low_modal_price, max(modal_price) AS high_modal_price
FROM facts WHERE modal_price > 0
GROUP BY commodity_code, commodity_name, year_num, quarter_num, ROLLUP (state, district, market)
