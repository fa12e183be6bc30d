WITH ${records}
SELECT src_offset, ${price_key}, commodity, grade, ${prices}, 'price-feed' AS source_api,
    received_at AT TIME ZONE 'UTC' AS ingested_at
FROM valid
