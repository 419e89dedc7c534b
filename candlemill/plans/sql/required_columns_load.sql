WITH marked AS (
    SELECT ticker IS NULL OR bar_time IS NULL OR close_price IS NULL AS is_refused,
        [ticker IS NULL, bar_time IS NULL, open_price IS NULL, high_price IS NULL, low_price IS NULL,
            close_price IS NULL, volume IS NULL, dividends IS NULL, stock_splits IS NULL, sector IS NULL] AS lacks
    FROM archive_bars
), listed(column_name, column_no, data_type, is_nullable) AS (
    VALUES ('ticker', 1, 'string', false), ('bar_time', 2, 'timestamp', false), ('open_price', 3, 'double', true),
        ('high_price', 4, 'double', true), ('low_price', 5, 'double', true), ('close_price', 6, 'double', false),
        ('volume', 7, 'bigint', true), ('dividends', 8, 'string', true), ('stock_splits', 9, 'string', true),
        ('sector', 10, 'string', true)
)
SELECT listed.*, count(*) FILTER (lacks[column_no] AND NOT is_refused) AS stored_nulls,
    count(*) FILTER (lacks[column_no] AND is_refused) AS refused_nulls,
    count(*) FILTER (NOT is_refused) AS stored_rows, count(*) FILTER (is_refused) AS refused_rows
FROM listed LEFT JOIN marked ON true GROUP BY ALL
