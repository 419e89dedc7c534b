WITH bars AS {{clean_bars}}
SELECT ticker, (row_number() OVER (PARTITION BY ticker ORDER BY close_price DESC, trade_date))::INT AS close_rank,
    trade_date, close_price
FROM bars WHERE trade_date > (SELECT max(trade_date) - INTERVAL 1 MONTH FROM bars) QUALIFY close_rank <= 5
