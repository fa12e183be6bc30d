WITH ${keyed_bronze}
SELECT ${price_key}, commodity_sk FROM keyed
