WITH ${pair_days},
${engle_granger},
speeds AS (
    SELECT subject, n, beta, regr_slope(change_a, previous) AS a, regr_slope(change_b, previous) AS b,
        1 + a - beta * b AS kept
    FROM steps GROUP BY subject, n, beta
)
SELECT subject.*, n AS shared_days, if(abs(beta) < 1e-9, 0, beta) AS beta, if(abs(a) < 1e-9, 0, a) AS speed_a,
    if(abs(b) < 1e-9, 0, b) AS speed_b, if(abs(kept) < 1e-9, 0, kept) AS persistence
FROM speeds
