WITH ${keyed_bronze}
SELECT ${price_key}, market_sk FROM keyed
