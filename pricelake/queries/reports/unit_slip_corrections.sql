WITH ${outliers},
slips AS (
    SELECT *, round(log10(cents / middle))::INTEGER AS digits_off, cents / 10 ^ digits_off AS corrected FROM outliers
)
SELECT ${price_key}, modal_price, middle / 100 AS local_median, digits_off,
    try_cast(round(corrected) / 100 AS DECIMAL(12, 2)) AS corrected_price
FROM slips WHERE digits_off <> 0 AND 4 * abs(corrected - middle) <= middle
