SELECT ticker, min(trade_date) AS first_date, max(trade_date) AS last_date FROM {{clean_bars}} GROUP BY ticker
