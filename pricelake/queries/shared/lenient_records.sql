${page_records},
lenient AS (
    SELECT * REPLACE (
        if(try_cast((element -> '$.Min_Price')::VARCHAR AS DOUBLE) = 0, NULL, min_price) AS min_price,
        if(try_cast((element -> '$.Max_Price')::VARCHAR AS DOUBLE) = 0, NULL, max_price) AS max_price,
        if(try_cast((element -> '$.Modal_Price')::VARCHAR AS DOUBLE) = 0, NULL, modal_price) AS modal_price
    )
    FROM typed
)
