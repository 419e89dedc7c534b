-- Per bar, period and pass 0 to 5, the value of the average that starts simple and is smoothed pass by pass.
WITH RECURSIVE passes AS (
    SELECT ticker, n, close_price, period, 0 AS pass_no,
        avg(close_price) OVER (PARTITION BY ticker, period ORDER BY n ROWS period - 1 PRECEDING) AS value
    FROM (SELECT *, unnest([9, 20, 50, 200]) AS period FROM {{numbered_bars}})
    UNION ALL
    SELECT ticker, n, close_price, period, pass_no + 1,
        coalesce(
            (2 * close_price + (period - 1) * lag(value) OVER (PARTITION BY ticker, period ORDER BY n)) / (period + 1),
            close_price)
    FROM passes WHERE pass_no < 5
)
SELECT * EXCLUDE close_price FROM passes
