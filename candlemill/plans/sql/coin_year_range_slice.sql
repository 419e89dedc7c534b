SELECT quote_id, ticker, trade_date, year(trade_date)::INT AS bar_year, close_price
FROM crypto_bars WHERE bar_year BETWEEN 2022 AND 2024
