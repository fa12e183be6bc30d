WITH newest AS (SELECT max(arrival_date) AS day FROM bronze_prices),
days AS (
    SELECT state, district, market,
        unnest(generate_series(min(arrival_date), (SELECT day FROM newest), INTERVAL 1 DAY))::DATE AS arrival_date
    FROM bronze_prices GROUP BY state, district, market
),
silent AS (
    SELECT *,
        arrival_date - (row_number() OVER (PARTITION BY state, district, market ORDER BY arrival_date))::INTEGER AS run
    FROM days ANTI JOIN bronze_prices USING (state, district, market, arrival_date)
)
SELECT state, district, market, min(arrival_date) AS gap_start, max(arrival_date) AS gap_end,
    count(*)::INTEGER AS gap_days, max(arrival_date) = (SELECT day FROM newest) AS ongoing
FROM silent GROUP BY state, district, market, run HAVING count(*) >= 7
