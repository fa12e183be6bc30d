WITH RECURSIVE ${pair_days},
${engle_granger},
tied AS (SELECT subject.* FROM tests WHERE df_stat < -3.34),
ties AS (
    SELECT * EXCLUDE (market_a, market_b), market_a AS market, market_b AS other FROM tied
    UNION ALL
    SELECT * EXCLUDE (market_a, market_b), market_b, market_a FROM tied
),
reach(${series}, origin) AS (
    SELECT ${series}, market FROM priced GROUP BY ALL HAVING count(*) >= 30
    UNION
    SELECT state, district, other, commodity_code, variety, origin FROM reach JOIN ties USING (${series})
)
SELECT ${series}, min(origin) AS group_market, count(DISTINCT origin)::INTEGER AS group_size,
    count(DISTINCT other)::INTEGER AS links
FROM reach LEFT JOIN ties USING (${series}) GROUP BY ALL
