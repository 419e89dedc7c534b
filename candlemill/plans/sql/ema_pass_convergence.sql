SELECT period AS ema_period, pass_no, count(error) AS bar_count, avg(error) AS mean_error_pct,
    max(error) AS max_error_pct
FROM (
    SELECT period, pass_no,
        abs(100 * (value / CASE period WHEN 9 THEN ema_9 WHEN 20 THEN ema_20 WHEN 50 THEN ema_50 ELSE ema_200 END - 1))
            AS error
    FROM {{iterated_averages}} JOIN {{recursive_averages}} USING (ticker, n)
)
RIGHT JOIN (SELECT period, pass_no::INT AS pass_no FROM unnest([9, 20, 50, 200]) p(period), range(6) n(pass_no))
    USING (period, pass_no)
GROUP BY period, pass_no
