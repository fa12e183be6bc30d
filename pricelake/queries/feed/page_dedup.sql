WITH ${records}, ${record_batches}
SELECT src_offset, offset_start, batch_id, ${price_key}, commodity, grade, ${prices}
FROM survivors JOIN batches USING (offset_start)
