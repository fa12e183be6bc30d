WITH ${priced},
monthly AS (SELECT ${series}, month_start, avg(price) AS price FROM priced GROUP BY ALL),
ratios AS (
    SELECT commodity_code, m.month_start, m.price / p.price AS ratio
    FROM monthly m JOIN monthly p USING (${series}) WHERE m.month_start = p.month_start + INTERVAL 1 MONTH
),
months AS (
    SELECT commodity_code,
        unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM monthly GROUP BY commodity_code
),
links AS (
    SELECT commodity_code, month_start, count(ratio) AS matched_series, coalesce(exp(avg(ln(ratio))), 1) AS link_ratio
    FROM months LEFT JOIN ratios USING (commodity_code, month_start) GROUP BY ALL
)
SELECT *, 100 * product(link_ratio) OVER (PARTITION BY commodity_code ORDER BY month_start) AS price_index FROM links
