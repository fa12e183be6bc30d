WITH ${priced},
observed AS (
    SELECT {state: state, district: district, market: market, commodity_code: commodity_code, variety: variety}
            AS subject,
        arrival_date, ln(price) AS a, avg(ln(price)) OVER (
            PARTITION BY commodity_code, arrival_date ORDER BY state, district, market
            RANGE BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE GROUP
        ) AS b
    FROM priced QUALIFY b IS NOT NULL
),
${engle_granger}
SELECT subject.*, n AS observations, if(abs(alpha) < 1e-9, 0, alpha) AS alpha, if(abs(beta) < 1e-9, 0, beta) AS beta,
    if(abs(df_stat) < 1e-9, 0, df_stat) AS df_stat, df_stat < -3.34 AS cointegrated
FROM tests WHERE least_variance >= 1e-12
