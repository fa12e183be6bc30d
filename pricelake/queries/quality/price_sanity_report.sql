WITH flagged AS (
    SELECT state, district, market, min_price + max_price + modal_price IS NULL AS incomplete,
        coalesce(min_price <= 0 OR max_price <= 0 OR modal_price <= 0, false) AS nonpositive,
        coalesce(min_price > max_price, false) AS inverted,
        coalesce(modal_price < min_price OR modal_price > max_price, false) AS outside
    FROM bronze_prices
)
SELECT state, district, market, count(*) AS price_rows, count(*) FILTER (incomplete) AS incomplete_rows,
    count(*) FILTER (nonpositive) AS nonpositive_rows, count(*) FILTER (inverted) AS inverted_rows,
    count(*) FILTER (outside) AS modal_outside_rows,
    count(*) FILTER (NOT (incomplete OR nonpositive OR inverted OR outside)) AS clean_rows
FROM flagged GROUP BY ALL
