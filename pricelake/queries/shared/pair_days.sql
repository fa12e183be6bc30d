${priced},
observed AS (
    SELECT {state: state, district: district, commodity_code: commodity_code, variety: variety,
            market_a: x.market, market_b: y.market} AS subject,
        arrival_date, ln(x.price) AS a, ln(y.price) AS b
    FROM priced x JOIN priced y USING (state, district, commodity_code, variety, arrival_date)
    WHERE x.market < y.market
)
