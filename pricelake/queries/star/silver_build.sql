WITH bronze AS (SELECT * FROM bronze_prices),
${loaded_star}
SELECT * FROM star
