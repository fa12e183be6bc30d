WITH filled(table_name, row_count, per_column) AS (
    SELECT 'bronze_prices', count(*), list_value(unpack(count(COLUMNS(*)))) FROM bronze_prices
    UNION ALL SELECT 'bronze_prices_lenient', count(*), list_value(unpack(count(COLUMNS(*)))) FROM bronze_prices_lenient
    UNION ALL SELECT 'ingest_audit', count(*), list_value(unpack(count(COLUMNS(*)))) FROM ingest_audit
    UNION ALL SELECT 'ingest_cursor', count(*), list_value(unpack(count(COLUMNS(*)))) FROM ingest_cursor
    UNION ALL SELECT 'dim_commodity', count(*), list_value(unpack(count(COLUMNS(*)))) FROM dim_commodity
    UNION ALL SELECT 'dim_market', count(*), list_value(unpack(count(COLUMNS(*)))) FROM dim_market
    UNION ALL SELECT 'dim_variety', count(*), list_value(unpack(count(COLUMNS(*)))) FROM dim_variety
    UNION ALL SELECT 'dim_date', count(*), list_value(unpack(count(COLUMNS(*)))) FROM dim_date
    UNION ALL SELECT 'fact_prices', count(*), list_value(unpack(count(COLUMNS(*)))) FROM fact_prices
    UNION ALL SELECT 'silver_runs', count(*), list_value(unpack(count(COLUMNS(*)))) FROM silver_runs
)
SELECT table_name, table_name NOT IN ('ingest_audit', 'ingest_cursor') AS created_first, false AS created_second,
    len(per_column)::INTEGER AS column_count, row_count,
    (row_count * len(per_column) - list_sum(per_column))::BIGINT AS null_cells
FROM filled
