WITH changes AS (
    SELECT ${series}, today.arrival_date AS day,
        ln((today.modal_price * 100)::DOUBLE / (before.modal_price * 100)::DOUBLE) AS change
    FROM bronze_prices today
    JOIN (SELECT * REPLACE (arrival_date + 1 AS arrival_date) FROM bronze_prices) before USING (${price_key})
    WHERE today.modal_price > 0 AND before.modal_price > 0
),
shifted AS (
    SELECT * REPLACE (day + lag_days AS day) FROM (SELECT *, unnest(range(-3, 4))::INTEGER AS lag_days FROM changes)
)
SELECT state, district, commodity_code, variety, a.market AS market_a, b.market AS market_b, lag_days,
    count(*)::INTEGER AS matched_days,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        THEN if(abs(corr(a.change, b.change)) < 1e-9, 0, corr(a.change, b.change)) END AS correlation
FROM shifted a JOIN changes b USING (state, district, commodity_code, variety, day)
WHERE a.market < b.market GROUP BY ALL HAVING count(*) >= 20
