WITH bars AS (SELECT * FROM {{clean_bars}} WHERE year(trade_date) = 2024),
pairs AS (
    SELECT a.symbol AS ticker_a, b.symbol AS ticker_b, count(DISTINCT list_type) AS shared_lists
    FROM watch_lists a JOIN watch_lists b USING (list_type) WHERE a.symbol < b.symbol GROUP BY ALL
)
SELECT ticker_a, ticker_b, shared_lists, count(*) AS shared_days,
    CASE WHEN count(DISTINCT a.close_price) > 1 AND count(DISTINCT b.close_price) > 1
        THEN corr(a.close_price, b.close_price) END AS correlation
FROM pairs JOIN bars a ON a.ticker = ticker_a JOIN bars b ON b.ticker = ticker_b AND b.trade_date = a.trade_date
GROUP BY ticker_a, ticker_b, shared_lists HAVING count(*) >= 2
