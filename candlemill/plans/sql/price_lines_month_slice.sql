SELECT * FROM {{usable_price_lines}} WHERE year(trade_date) = 2022 AND month(trade_date) = 12
