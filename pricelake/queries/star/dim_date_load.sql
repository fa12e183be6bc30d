WITH ${calendar}
SELECT * FROM calendar ANTI JOIN dim_date USING (full_date)
