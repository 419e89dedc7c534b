SELECT ticker, trade_date, volume, avg(volume) OVER (PARTITION BY ticker) AS avg_volume,
    stddev_samp(volume) OVER (PARTITION BY ticker) AS volume_deviation, (volume - avg_volume) / volume_deviation AS z_score
FROM {{clean_bars}} WHERE year(trade_date) = 2024 QUALIFY volume > avg_volume + 2 * volume_deviation
