SELECT ticker, split_name, forecast_name, count(*) AS window_count,
    avg(abs(target - predicted)) AS mae, avg((target - predicted) ** 2) AS mse
FROM (
    SELECT *, unnest(['last_close', 'mean_of_three']) AS forecast_name,
        unnest([lag_1, (lag_1 + lag_2 + lag_3) / 3]) AS predicted
    FROM {{lag_feature_table}}
)
GROUP BY ALL
