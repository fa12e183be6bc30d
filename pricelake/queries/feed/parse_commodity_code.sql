WITH ${records}
SELECT src_offset, commodity_code, ('commodity_code' IN invalid)::INTEGER AS invalid_values FROM typed
