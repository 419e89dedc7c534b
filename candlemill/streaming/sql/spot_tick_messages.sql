SELECT tick_id, coin, polled_at, amount::DOUBLE AS price, message,
    row_number() OVER (PARTITION BY coin ORDER BY polled_at, tick_id) AS message_no
FROM {{parsed_ticks}} WHERE amount IS NOT NULL
