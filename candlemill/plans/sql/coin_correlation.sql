WITH bars AS {{clean_coin_bars}}
SELECT a.ticker, count(*) AS shared_days,
    CASE WHEN count(DISTINCT a.close_price) > 1 AND count(DISTINCT b.close_price) > 1
        THEN corr(a.close_price, b.close_price) END AS correlation
FROM bars a JOIN bars b USING (trade_date) WHERE b.ticker = 'VELQ-USD' AND a.ticker <> b.ticker GROUP BY a.ticker
