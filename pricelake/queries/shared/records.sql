raw AS (SELECT src_offset, offset_start, limit_used, received_at, r FROM (SELECT DISTINCT * FROM feed_records) r),
${typing},
valid AS (
    SELECT src_offset, offset_start, received_at, ${price_key}, commodity, grade, ${prices}
    FROM typed WHERE invalid = [] AND lost_price_key = []
),
survivors AS (
    SELECT * FROM valid QUALIFY src_offset = min(src_offset) OVER (PARTITION BY offset_start, ${price_key})
)
