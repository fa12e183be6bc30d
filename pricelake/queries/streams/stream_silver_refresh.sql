WITH bronze AS (SELECT * FROM bronze_prices),
${loaded_star}
SELECT ${price_key}, ${prices}, source_batch_id FROM star
