SELECT country, ticker, trade_date, open_price, close_price, log2(close_price) AS log_close,
    log2(close_price) - log2(previous_close) AS log_diff
FROM {{numbered_bars}} JOIN (SELECT DISTINCT symbol AS ticker, country FROM instruments) USING (ticker)
WHERE country IN ('United States', 'Brazil', 'France', 'Germany', 'Japan') AND n > 1 AND NOT isnan(open_price)
