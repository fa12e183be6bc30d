WITH ${facts},
compared AS (
    SELECT *, modal_price::DOUBLE / avg(modal_price::DOUBLE) OVER (
        PARTITION BY date_id, market_sk, commodity_sk
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    ) AS ratio
    FROM facts WHERE modal_price > 0
)
SELECT commodity_code, variety AS variety_name, commodity_name, count(*) AS compared_facts,
    count(DISTINCT market_sk) AS markets, exp(avg(ln(ratio))) AS price_ratio
FROM compared WHERE ratio IS NOT NULL GROUP BY ALL
