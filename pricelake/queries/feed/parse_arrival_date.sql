WITH ${records}
SELECT src_offset, arrival_date, ('arrival_date' IN invalid)::INTEGER AS invalid_values FROM typed
