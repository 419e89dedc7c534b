SELECT ticker, trade_date, close_price, ema_9, ema_20, ema_50, ema_200 FROM {{recursive_averages}}
