WITH split AS (
    SELECT *, CASE WHEN n <= 7 * count(*) OVER (PARTITION BY ticker) // 10 THEN 'train' ELSE 'test' END AS split_name
    FROM {{numbered_bars}}
), scales AS (
    SELECT ticker, min(close_price) AS scale_min, coalesce(nullif(max(close_price) - scale_min, 0), 1) AS scale_range
    FROM split WHERE split_name = 'train' GROUP BY ticker
)
SELECT ticker, trade_date, split_name,
    list((close_price - scale_min) / scale_range)
        OVER (PARTITION BY ticker, split_name ORDER BY n ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS features,
    (close_price - scale_min) / scale_range AS target, scale_min, scale_range
FROM split JOIN scales USING (ticker) QUALIFY len(features) = 30
