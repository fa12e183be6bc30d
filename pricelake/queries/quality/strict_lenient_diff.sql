SELECT state, district, market, l.commodity, variety, arrival_date, commodity_code,
    CASE WHEN commodity_code IS NULL THEN 'no_code' WHEN batch_id IS NULL THEN 'not_in_strict'
        WHEN [l.min_price, l.max_price, l.modal_price] IS DISTINCT FROM [s.min_price, s.max_price, s.modal_price]
            THEN 'prices_differ' END AS finding,
    l.modal_price AS lenient_modal_price, s.modal_price AS strict_modal_price
FROM bronze_prices_lenient l LEFT JOIN bronze_prices s USING (${price_key})
WHERE finding IS NOT NULL
