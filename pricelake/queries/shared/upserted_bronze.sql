${current_records},
upserted AS (
    SELECT ${price_key},
        if(b.batch_id IS NULL, c.commodity, b.commodity) AS commodity,
        if(b.batch_id IS NULL, c.grade, b.grade) AS grade,
        if(last_page IS NULL, b.min_price, c.min_price) AS min_price,
        if(last_page IS NULL, b.max_price, c.max_price) AS max_price,
        if(last_page IS NULL, b.modal_price, c.modal_price) AS modal_price,
        b.batch_id AS stored_batch, last_page
    FROM bronze_prices b FULL JOIN current_prices c USING (${price_key})
)
