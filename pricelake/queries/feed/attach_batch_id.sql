WITH ${record_batches}
SELECT DISTINCT src_offset, offset_start, batch_id, state, district, market, commodity, variety, grade, arrival_date,
    ${prices}, commodity_code
FROM feed_records JOIN batches USING (offset_start)
