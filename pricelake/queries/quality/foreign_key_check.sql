WITH children(child_table, child_column, value, found) AS (
    SELECT 'bronze_prices', 'batch_id', batch_id, batch_id IN (SELECT batch_id FROM ingest_audit) FROM bronze_prices
    UNION ALL SELECT 'dim_variety', 'commodity_sk', commodity_sk,
        commodity_sk IN (SELECT commodity_sk FROM dim_commodity) FROM dim_variety
    UNION ALL SELECT 'fact_prices', 'source_batch_id', source_batch_id,
        source_batch_id IN (SELECT batch_id FROM ingest_audit) FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'date_id', date_id, date_id IN (SELECT date_id FROM dim_date) FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'market_sk', market_sk,
        market_sk IN (SELECT market_sk FROM dim_market) FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'commodity_sk', commodity_sk,
        commodity_sk IN (SELECT commodity_sk FROM dim_commodity) FROM fact_prices
    UNION ALL SELECT 'fact_prices', 'variety_sk', variety_sk,
        variety_sk IN (SELECT variety_sk FROM dim_variety) FROM fact_prices
),
foreign_keys(child_table, child_column, parent_table) AS (
    VALUES ('bronze_prices', 'batch_id', 'ingest_audit'), ('dim_variety', 'commodity_sk', 'dim_commodity'),
        ('fact_prices', 'source_batch_id', 'ingest_audit'), ('fact_prices', 'date_id', 'dim_date'),
        ('fact_prices', 'market_sk', 'dim_market'), ('fact_prices', 'commodity_sk', 'dim_commodity'),
        ('fact_prices', 'variety_sk', 'dim_variety')
)
SELECT child_table, child_column, parent_table, count(value) AS child_rows,
    count(*) FILTER (NOT found) AS orphan_rows, count(DISTINCT value) FILTER (NOT found) AS orphan_keys,
    min(value) FILTER (NOT found) AS smallest_orphan
FROM foreign_keys LEFT JOIN children USING (child_table, child_column) GROUP BY ALL
