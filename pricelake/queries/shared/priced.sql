priced AS (
    SELECT *, modal_price::DOUBLE AS price, date_trunc('month', arrival_date)::DATE AS month_start
    FROM bronze_prices WHERE modal_price > 0
)
