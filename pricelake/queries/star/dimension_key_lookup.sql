WITH ${keyed_bronze}
SELECT ${price_key}, date_id, market_sk, commodity_sk, variety_sk, resolved FROM keyed
