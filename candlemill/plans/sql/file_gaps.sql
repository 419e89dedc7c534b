-- Each business day that a checked file lacks, with the first and last day that the file has.
WITH days AS (SELECT DISTINCT file_path, day FROM {{file_lines}}),
expected AS (
    SELECT file_path, ticker, unnest(generate_series(DATE '2025-01-01', DATE '2025-02-28', INTERVAL 1 DAY))::DATE AS day
    FROM {{data_files}} WHERE readable AND list_contains(header, 'Date')
)
SELECT * FROM expected
ANTI JOIN days USING (file_path, day)
LEFT JOIN (SELECT file_path, min(day) AS first_day, max(day) AS last_day FROM days GROUP BY ALL) USING (file_path)
WHERE isodow(day) <= 5
