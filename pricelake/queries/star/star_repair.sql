WITH bronze AS (FROM bronze_prices), ${loaded_star},
compared AS (
    SELECT arrival_id AS stored_arrival_id, ${price_key},
        CASE WHEN arrival_id IS NULL THEN 'inserted' WHEN batch_id IS NULL THEN 'surplus'
            WHEN (s.min_price, s.max_price, s.modal_price, s.source_batch_id)
                IS DISTINCT FROM (b.min_price, b.max_price, b.modal_price, batch_id) THEN 'restored' END AS action,
        s.modal_price AS old_modal_price, s.source_batch_id AS old_batch_id,
        b.min_price, b.max_price, b.modal_price, batch_id AS source_batch_id
    FROM (FROM bronze SEMI JOIN names USING (commodity_code)) b FULL JOIN stored s USING (${price_key})
)
SELECT * FROM compared WHERE action IS NOT NULL
UNION ALL BY NAME
SELECT arrival_id AS stored_arrival_id, 'orphan' AS action, modal_price AS old_modal_price,
    source_batch_id AS old_batch_id
FROM fact_prices ANTI JOIN stored USING (arrival_id)
