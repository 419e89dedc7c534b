SELECT ticker, min(close_price) AS min_price, max(close_price) AS max_price, avg(close_price) AS avg_price,
    count(*) AS days_traded, (row_number() OVER (ORDER BY round(avg_price, 8) DESC, ticker))::INT AS price_rank
FROM {{clean_coin_bars}} GROUP BY ticker QUALIFY price_rank <= 15
