keyed AS (
    SELECT b.*, d.date_id, m.market_sk, c.commodity_sk, v.variety_sk,
        d.date_id IS NOT NULL AND m.market_sk IS NOT NULL AND v.variety_sk IS NOT NULL AS resolved
    FROM bronze_prices b
    LEFT JOIN dim_date d ON d.full_date = b.arrival_date
    LEFT JOIN dim_market m ON m.market_name = b.market AND m.district = b.district AND m.state = b.state
    LEFT JOIN dim_commodity c ON c.commodity_code = b.commodity_code
    LEFT JOIN dim_variety v ON v.commodity_sk = c.commodity_sk AND v.variety_name = b.variety
)
