local AS (
    SELECT ${price_key}, modal_price, (modal_price * 100)::DOUBLE AS cents, count(*) OVER w AS n,
        median(cents) OVER w AS middle, mad(cents) OVER w AS deviation
    FROM bronze_prices WHERE modal_price > 0
    WINDOW w AS (
        PARTITION BY ${series} ORDER BY arrival_date
        RANGE BETWEEN INTERVAL 15 DAY PRECEDING AND INTERVAL 15 DAY FOLLOWING
    )
),
outliers AS (FROM local WHERE n >= 7 AND abs(cents - middle) > 5 * deviation AND 10 * abs(cents - middle) > middle)
