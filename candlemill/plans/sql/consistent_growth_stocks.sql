WITH months AS (
    SELECT ticker, month(trade_date) AS month, arg_max(close_price, trade_date) AS month_end,
        month_end > lag(month_end) OVER (PARTITION BY ticker ORDER BY month) AS rose
    FROM {{clean_bars}}
    WHERE year(trade_date) = 2024 AND ticker IN (SELECT symbol FROM instruments WHERE sector = 'Technology')
    GROUP BY ticker, month
)
SELECT ticker, arg_min(month_end, month) AS january_close, arg_max(month_end, month) AS december_close,
    100 * (december_close / january_close - 1) AS growth_pct
FROM months GROUP BY ticker HAVING count(*) FILTER (rose) = 11
