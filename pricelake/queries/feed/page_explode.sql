WITH ${page_records}
SELECT feed_name, offset_start, src_offset, fetch_id, r.* FROM raw
