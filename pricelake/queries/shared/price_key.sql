${series}, arrival_date
