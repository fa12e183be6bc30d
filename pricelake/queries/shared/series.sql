state, district, market, commodity_code, variety
