WITH ${page_records}
SELECT feed_name, offset_start, src_offset, array_to_string(bad_if_lenient, ',') AS bad_fields
FROM typed WHERE bad_if_lenient <> []
