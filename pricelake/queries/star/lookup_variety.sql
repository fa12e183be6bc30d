WITH ${keyed_bronze}
SELECT ${price_key}, commodity_sk, variety_sk FROM keyed
