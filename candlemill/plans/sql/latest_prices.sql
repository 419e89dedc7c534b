WITH bars AS {{clean_bars}}
SELECT trade_date, ticker, close_price, (row_number() OVER (ORDER BY trade_date DESC, ticker))::INT AS row_no
FROM bars WHERE trade_date >= (SELECT max(trade_date) - 7 FROM bars) QUALIFY row_no <= 20
