bronze AS (SELECT * FROM bronze_prices),
${days},
calendar AS (
    SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_id, full_date, day(full_date)::SMALLINT AS day_num,
        month(full_date)::SMALLINT AS month_num, monthname(full_date) AS month_name,
        quarter(full_date)::SMALLINT AS quarter_num, year(full_date)::SMALLINT AS year_num,
        isodow(full_date)::SMALLINT AS day_of_week, dayname(full_date) AS day_name,
        isodow(full_date) > 5 AS is_weekend, week(full_date)::SMALLINT AS week_of_year
    FROM days
)
