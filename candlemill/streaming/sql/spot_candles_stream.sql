SELECT coin, date_trunc('minute', polled_at) AS minute_start, arg_min(price, message_no) AS open_price,
    max(price) AS high_price, min(price) AS low_price, arg_max(price, message_no) AS close_price, count(*) AS tick_count
FROM {{spot_tick_messages}} GROUP BY coin, minute_start
