WITH faults AS (
    SELECT file_path,
        bool_or(texts['Date'] <> '' AND bar_time IS NULL) AS bad_date,
        bool_or(len([
            name FOR name IN ['Open', 'High', 'Low', 'Close', 'Volume'] IF texts[name] <> '' AND numbers[name] IS NULL
        ]) > 0) AS bad_number
    FROM {{file_lines}} GROUP BY file_path
), judged AS (
    SELECT *,
        [name FOR name IN ['Date', 'Open', 'High', 'Low', 'Close', 'Volume', 'Ticker']
            IF readable AND NOT list_contains(header, name)] AS lacking,
        CASE WHEN NOT readable THEN 'unreadable' WHEN len(lacking) > 0 THEN 'missing_columns'
            WHEN bad_date THEN 'bad_date' WHEN bad_number THEN 'bad_number' END AS reject_reason
    FROM {{data_files}} LEFT JOIN faults USING (file_path)
)
SELECT file_path, nullif(regexp_extract(file_path, 'node-\d\d'), '') AS source_node,
    reject_reason IS NULL AS accepted, reject_reason, lacking AS missing_columns,
    CASE WHEN reject_reason IS NULL THEN len(lines) ELSE 0 END AS loaded_rows
FROM judged
