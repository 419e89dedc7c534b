SELECT * EXCLUDE open_price, CASE WHEN trade_date >= DATE '2024-01-01' THEN 'second load' END AS load_note
FROM crypto_bars
