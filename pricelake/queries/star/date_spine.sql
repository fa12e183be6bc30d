WITH ${calendar}
SELECT full_date FROM days
