WITH ${priced},
steps AS (
    SELECT ${series}, lag(ln(price)) OVER (PARTITION BY ${series} ORDER BY arrival_date) AS previous,
        ln(price) - previous AS change
    FROM priced
),
fits AS (
    SELECT ${series}, count(*)::INTEGER AS n, regr_intercept(change, previous) AS constant,
        regr_slope(change, previous) AS slope, regr_sxx(change, previous) AS spread
    FROM steps GROUP BY ALL HAVING n >= 30 AND min(previous) < max(previous)
),
tests AS (
    SELECT ${series}, n, slope,
        slope / sqrt(sum((change - constant - slope * previous) ^ 2) / (n - 3) / spread) AS statistic
    FROM steps JOIN fits USING (${series})
    GROUP BY ${series}, n, slope, spread HAVING avg((change - constant - slope * previous) ^ 2) >= 1e-12
)
SELECT ${series}, n AS observations, if(abs(slope) < 1e-9, 0, slope) AS gamma,
    if(abs(statistic) < 1e-9, 0, statistic) AS df_stat, statistic < -2.86 AS stationary
FROM tests
