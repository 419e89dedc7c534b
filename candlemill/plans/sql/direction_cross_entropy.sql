WITH labels AS (
    SELECT ticker, n, CASE WHEN close_price < previous_close THEN 0 WHEN close_price = previous_close THEN 1 ELSE 2 END AS label
    FROM {{numbered_bars}} WHERE n > 1
), examples AS (
    SELECT ticker, label,
        count(*) FILTER (label = 0) OVER earlier AS fell,
        count(*) FILTER (label = 1) OVER earlier AS stayed,
        count(*) FILTER (label = 2) OVER earlier AS rose
    FROM labels WINDOW earlier AS (PARTITION BY ticker ORDER BY n ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
    QUALIFY fell + stayed + rose = 30
)
SELECT ticker, count(*) AS example_count,
    avg(-ln(least(greatest([fell, stayed, rose][label + 1] / 30, 1e-7), 1 - 1e-7))) AS categorical_loss,
    categorical_loss AS sparse_loss,
    avg((label = CASE WHEN fell >= stayed AND fell >= rose THEN 0 WHEN stayed >= rose THEN 1 ELSE 2 END)::INT) AS accuracy
FROM examples GROUP BY ticker
