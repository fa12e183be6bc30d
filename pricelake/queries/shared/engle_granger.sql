-- Tests a on b for each subject of the relation observed.
long_run AS (
    SELECT subject, count(*)::INTEGER AS n, regr_intercept(a, b) AS alpha, regr_slope(a, b) AS beta,
        least(var_pop(a), var_pop(b)) AS least_variance
    FROM observed GROUP BY subject HAVING n >= 30 AND min(a) < max(a) AND min(b) < max(b)
),
steps AS (
    SELECT subject, n, alpha, beta, least_variance, a - alpha - beta * b AS e, lag(e) OVER w AS previous,
        a - lag(a) OVER w AS change_a, b - lag(b) OVER w AS change_b
    FROM observed JOIN long_run USING (subject)
    WINDOW w AS (PARTITION BY subject ORDER BY arrival_date)
    QUALIFY avg(e * e) OVER (PARTITION BY subject) >= 1e-12
),
gammas AS (
    SELECT subject, sum(previous * (e - previous)) / sum(previous * previous) AS gamma FROM steps GROUP BY subject
),
tests AS (
    SELECT subject, n, alpha, beta, gamma, least_variance,
        gamma / sqrt(sum((e - previous - gamma * previous) ^ 2) / (n - 2) / sum(previous * previous)) AS df_stat
    FROM steps JOIN gammas USING (subject)
    GROUP BY subject, n, alpha, beta, gamma, least_variance
    HAVING avg((e - previous - gamma * previous) ^ 2) >= 1e-12
)
