SELECT table_name, lower(column_name) AS column_name, ordinal_position::INT AS column_no,
    CASE c.data_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
        ELSE lower(c.data_type) END AS data_type,
    list_sort([other FOR other IN holders IF other <> table_name]) AS also_in, len(holders) > 1 AS is_common
FROM (
    SELECT *, list(table_name) OVER (PARTITION BY lower(column_name)) AS holders
    FROM information_schema.columns
    WHERE table_name IN (
        'daily_bars', 'archive_bars', 'crypto_bars', 'bar_files', 'price_lines', 'instruments',
        'master_tickers', 'watch_lists', 'spot_ticks', 'web_pages', 'work_tickets', 'data_requests')
) c
