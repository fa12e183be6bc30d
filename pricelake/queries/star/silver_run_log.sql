WITH bronze AS (SELECT * FROM bronze_prices),
${loaded_star},
runs(turn, status, rows_dim_commodity, rows_dim_market, rows_dim_variety, rows_dim_date, rows_fact_prices) AS (
    SELECT 1, 'FAILED',
        (SELECT count(*) FROM names ANTI JOIN dim_commodity USING (commodity_code)),
        (SELECT count(*) FROM (
            SELECT state, district, market FROM bronze EXCEPT SELECT state, district, market_name FROM dim_market)),
        (SELECT count(*) FROM (
            SELECT commodity_code, variety FROM bronze JOIN names USING (commodity_code)
            EXCEPT SELECT commodity_code, variety_name FROM dim_variety JOIN dim_commodity USING (commodity_sk))),
        (SELECT count(*) FROM days ANTI JOIN dim_date USING (full_date)),
        NULL
    UNION ALL SELECT 2, 'SUCCESS', 0, 0, 0, 0, (SELECT count(*) FROM star WHERE action <> 'kept')
    UNION ALL SELECT 3, 'SUCCESS', 0, 0, 0, 0, 0
)
SELECT (SELECT coalesce(max(run_id), 0) FROM silver_runs) + turn AS run_id, * EXCLUDE (turn) FROM runs
