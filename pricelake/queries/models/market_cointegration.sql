WITH ${pair_days},
${engle_granger}
SELECT subject.*, n AS shared_days, if(abs(alpha) < 1e-9, 0, alpha) AS alpha, if(abs(beta) < 1e-9, 0, beta) AS beta,
    if(abs(gamma) < 1e-9, 0, gamma) AS gamma, if(abs(df_stat) < 1e-9, 0, df_stat) AS df_stat,
    df_stat < -3.34 AS cointegrated
FROM tests
