WITH windows AS (
    SELECT ticker, trade_date, lag(close_price, 3) OVER series AS lag_3, lag(close_price, 2) OVER series AS lag_2,
        lag(close_price, 1) OVER series AS lag_1, close_price AS target
    FROM {{clean_bars}}
    WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
    QUALIFY lag_3 IS NOT NULL AND trade_date BETWEEN DATE '2021-03-25' AND DATE '2022-03-23'
)
SELECT *, CASE
    WHEN row_number() OVER series <= 8 * count(*) OVER (PARTITION BY ticker) // 10 THEN 'train'
    WHEN row_number() OVER series <= 9 * count(*) OVER (PARTITION BY ticker) // 10 THEN 'validation'
    ELSE 'test' END AS split_name
FROM windows WINDOW series AS (PARTITION BY ticker ORDER BY trade_date)
