WITH ${records}
SELECT ${price_key}, commodity, grade, ${prices}, src_offset
FROM valid ANTI JOIN bronze_prices USING (${price_key})
QUALIFY src_offset = min(src_offset) OVER (PARTITION BY ${price_key})
