${records},
current_prices AS (
    SELECT ${price_key},
        first(commodity ORDER BY offset_start) AS commodity, first(grade ORDER BY offset_start) AS grade,
        last(min_price ORDER BY offset_start) AS min_price, last(max_price ORDER BY offset_start) AS max_price,
        last(modal_price ORDER BY offset_start) AS modal_price,
        min(offset_start) AS first_page, max(offset_start) AS last_page
    FROM survivors GROUP BY ALL
)
