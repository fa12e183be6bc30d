WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ${series} ORDER BY arrival_date)
        - row_number() OVER (PARTITION BY ${series}, modal_price ORDER BY arrival_date) AS run
    FROM bronze_prices WHERE modal_price > 0
)
SELECT ${series}, min(arrival_date) AS first_date, max(arrival_date) AS last_date, modal_price,
    count(*)::INTEGER AS report_count
FROM numbered GROUP BY ${series}, modal_price, run HAVING count(*) >= 10
