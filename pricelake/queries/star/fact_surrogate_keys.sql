WITH ${facts}
SELECT ${price_key},
    coalesce(f.arrival_id, (SELECT coalesce(max(arrival_id), 0) FROM fact_prices)
        + row_number() OVER (PARTITION BY f.arrival_id IS NULL ORDER BY arrival_date, ${series})) AS arrival_id,
    f.arrival_id IS NULL AS is_new
FROM bronze_prices LEFT JOIN facts f USING (${price_key})
