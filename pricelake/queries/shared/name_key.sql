state, district, market, commodity, variety, arrival_date
