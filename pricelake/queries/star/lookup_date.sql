WITH ${keyed_bronze}
SELECT ${price_key}, date_id FROM keyed
