WITH RECURSIVE ${strict_ingest},
${loaded_star}
SELECT state, commodity_code, date_trunc('month', arrival_date)::DATE AS month_start, commodity_name,
    count(*) AS fact_rows, count(DISTINCT (district, market)) AS markets, count(modal_price) AS priced_rows,
    avg(modal_price)::DOUBLE AS avg_modal_price
FROM star GROUP BY ALL
