WITH RECURSIVE ${priced},
effects(state, district, market, price_rows, effect, turn) AS (
    SELECT state, district, market, count(*), 0::DOUBLE, 0 FROM priced GROUP BY state, district, market
    UNION ALL
    SELECT state, district, market, count(*), avg(y - level), turn + 1
    FROM (
        SELECT state, district, market, turn, ln(price) AS y,
            avg(ln(price) - effect) OVER (PARTITION BY commodity_code, variety, month_start) AS level
        FROM priced JOIN effects USING (state, district, market) WHERE turn < 10
    )
    GROUP BY state, district, market, turn
)
SELECT state, district, market, price_rows, exp(effect) AS price_factor FROM effects WHERE turn = 10
