WITH RECURSIVE markets AS (
    SELECT state, district, market, count(*) AS price_rows, regexp_replace(
        trim(translate(market, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' '), ' +', ' ', 'g'
    ) AS name
    FROM bronze_prices GROUP BY state, district, market
),
links AS (
    SELECT state, district, x.market, y.market AS other
    FROM markets x JOIN markets y USING (state, district)
    WHERE list_bool_or([
        left(x.name, i) = left(y.name, i) AND list_has_any(
            [substr(x.name, i + 1), substr(x.name, i + 2)], [substr(y.name, i + 1), substr(y.name, i + 2)]
        ) FOR i IN range(length(x.name) + 1)
    ])
),
reach(state, district, origin, market) AS (
    SELECT state, district, market, market FROM markets
    UNION
    SELECT state, district, origin, other FROM reach JOIN links USING (state, district, market)
)
SELECT state, district, origin AS market, max(m.price_rows) FILTER (m.market = origin) AS price_rows,
    first(m.market ORDER BY m.price_rows DESC, m.market) AS canonical_market, count(*)::INTEGER AS group_size
FROM reach JOIN markets m USING (state, district, market) GROUP BY state, district, origin
