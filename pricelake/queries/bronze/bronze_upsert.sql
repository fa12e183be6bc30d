WITH ${upserted_bronze}, ${record_batches}
SELECT ${price_key}, commodity, grade, ${prices}, coalesce(batch_id, stored_batch) AS batch_id,
    CASE WHEN stored_batch IS NULL THEN 'inserted' WHEN last_page IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM upserted LEFT JOIN batches ON offset_start = last_page
