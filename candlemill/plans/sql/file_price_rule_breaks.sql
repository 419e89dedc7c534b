SELECT file_path, ticker,
    count(*) FILTER (numbers['Open'] < 0) AS negative_open,
    count(*) FILTER (numbers['High'] < 0) AS negative_high,
    count(*) FILTER (numbers['Low'] < 0) AS negative_low,
    count(*) FILTER (numbers['Close'] < 0) AS negative_close,
    count(*) FILTER (numbers['High'] < numbers['Low']) AS high_below_low,
    count(*) FILTER (numbers['Volume'] = 0) AS zero_volume_days
FROM {{file_lines}} GROUP BY file_path, ticker
HAVING negative_open + negative_high + negative_low + negative_close + high_below_low + zero_volume_days > 0
