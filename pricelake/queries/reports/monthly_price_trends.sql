WITH ${priced},
months AS (
    SELECT state, commodity_code, month_start, count(*) AS price_rows, avg(price) AS avg_modal_price
    FROM priced GROUP BY ALL
)
SELECT m.*, m.avg_modal_price / p.avg_modal_price AS month_ratio, m.avg_modal_price / y.avg_modal_price AS year_ratio
FROM months m
LEFT JOIN months p ON p.state = m.state AND p.commodity_code = m.commodity_code
    AND p.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.state = m.state AND y.commodity_code = m.commodity_code
    AND y.month_start = m.month_start - INTERVAL 12 MONTH
