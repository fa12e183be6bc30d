WITH ${records}
SELECT src_offset, ${prices}, len([name FOR name IN invalid IF name LIKE '%price'])::INTEGER AS invalid_values
FROM typed
