min_price, max_price, modal_price
