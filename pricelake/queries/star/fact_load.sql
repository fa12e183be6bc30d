WITH ${keyed_bronze}
SELECT date_id, market_sk, commodity_sk, variety_sk,
    CASE WHEN arrival_id IS NULL THEN 'inserted' WHEN batch_id > f.source_batch_id THEN 'updated' ELSE 'kept' END
        AS action,
    if(action = 'kept', f.min_price, b.min_price) AS min_price,
    if(action = 'kept', f.max_price, b.max_price) AS max_price,
    if(action = 'kept', f.modal_price, b.modal_price) AS modal_price,
    greatest(batch_id, f.source_batch_id) AS source_batch_id
FROM fact_prices f
FULL JOIN (SELECT * FROM keyed WHERE resolved) b USING (date_id, market_sk, commodity_sk, variety_sk)
