WITH ${facts}
SELECT date_trunc('month', arrival_date)::DATE AS month_start,
    CASE WHEN arrival_id IS NULL THEN 'bronze_only' WHEN batch_id IS NULL THEN 'fact_only'
        WHEN [b.min_price, b.max_price, b.modal_price] IS DISTINCT FROM [f.min_price, f.max_price, f.modal_price]
            THEN 'prices_differ'
        WHEN batch_id <> source_batch_id THEN 'batch_differs' ELSE 'equal' END AS finding,
    count(*) AS key_count, coalesce(sum(b.modal_price), 0)::DECIMAL(28, 2) AS bronze_modal_sum,
    coalesce(sum(f.modal_price), 0)::DECIMAL(28, 2) AS fact_modal_sum
FROM bronze_prices b FULL JOIN facts f USING (${price_key}) GROUP BY ALL
