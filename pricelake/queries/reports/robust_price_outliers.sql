WITH ${outliers}
SELECT ${price_key}, modal_price, n::INTEGER AS neighbours, middle / 100 AS local_median,
    deviation / 100 AS local_mad, if(cents > middle, 'high', 'low') AS direction
FROM outliers
