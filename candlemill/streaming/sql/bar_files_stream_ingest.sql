SELECT ticker, count(DISTINCT file_path) AS file_count, count(*) AS row_count,
    min(bar_time) AS first_time, max(bar_time) AS last_time, sum(volume)::BIGINT AS total_volume
FROM {{bar_files_to_bronze}} GROUP BY ticker
