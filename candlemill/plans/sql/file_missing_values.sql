SELECT file_path, ticker, count(*) AS total_rows,
    sum((texts['Open'] = '')::INT)::BIGINT AS missing_open,
    sum((texts['High'] = '')::INT)::BIGINT AS missing_high,
    sum((texts['Low'] = '')::INT)::BIGINT AS missing_low,
    sum((texts['Close'] = '')::INT)::BIGINT AS missing_close,
    sum((texts['Volume'] = '')::INT)::BIGINT AS missing_volume
FROM {{file_lines}} GROUP BY file_path, ticker
HAVING greatest(missing_open, missing_high, missing_low, missing_close, missing_volume) > 0
