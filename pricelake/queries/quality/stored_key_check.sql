WITH counts(table_name, names, table_rows, distinct_keys) AS (
    SELECT 'bronze_prices', '${price_key}', count(*), count(DISTINCT (${price_key})) FROM bronze_prices
    UNION ALL SELECT 'bronze_prices_lenient', '${name_key}', count(*), count(DISTINCT (${name_key})) FROM bronze_prices_lenient
    UNION ALL SELECT 'ingest_audit', 'batch_id', count(*), count(DISTINCT (batch_id)) FROM ingest_audit
    UNION ALL SELECT 'ingest_cursor', 'feed_name, ingest_mode', count(*),
        count(DISTINCT (feed_name, ingest_mode)) FROM ingest_cursor
    UNION ALL SELECT 'dim_commodity', 'commodity_code', count(*), count(DISTINCT (commodity_code)) FROM dim_commodity
    UNION ALL SELECT 'dim_commodity', 'commodity_sk', count(*), count(DISTINCT (commodity_sk)) FROM dim_commodity
    UNION ALL SELECT 'dim_market', 'state, district, market_name', count(*),
        count(DISTINCT (state, district, market_name)) FROM dim_market
    UNION ALL SELECT 'dim_market', 'market_sk', count(*), count(DISTINCT (market_sk)) FROM dim_market
    UNION ALL SELECT 'dim_variety', 'commodity_sk, variety_name', count(*),
        count(DISTINCT (commodity_sk, variety_name)) FROM dim_variety
    UNION ALL SELECT 'dim_variety', 'variety_sk', count(*), count(DISTINCT (variety_sk)) FROM dim_variety
    UNION ALL SELECT 'dim_date', 'full_date', count(*), count(DISTINCT (full_date)) FROM dim_date
    UNION ALL SELECT 'dim_date', 'date_id', count(*), count(DISTINCT (date_id)) FROM dim_date
    UNION ALL SELECT 'fact_prices', 'date_id, market_sk, commodity_sk, variety_sk', count(*),
        count(DISTINCT (date_id, market_sk, commodity_sk, variety_sk)) FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'arrival_id', count(*), count(DISTINCT (arrival_id)) FROM fact_prices
    UNION ALL SELECT 'silver_runs', 'run_id', count(*), count(DISTINCT (run_id)) FROM silver_runs
)
SELECT table_name, replace(names, ' ', '') AS key_columns, table_rows, table_rows - distinct_keys AS surplus_rows
FROM counts
