WITH ${lenient_records}
SELECT feed_name, offset_start, src_offset, ${price_key}, commodity, grade, ${prices}, 'price-feed' AS source_api
FROM lenient WHERE invalid_if_lenient = []
