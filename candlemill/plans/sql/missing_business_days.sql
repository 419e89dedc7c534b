SELECT file_path, ticker, count(*)::INT AS missing_days,
    (count(*) FILTER (month(day) = 1))::INT AS missing_jan,
    (count(*) FILTER (month(day) = 2))::INT AS missing_feb,
    (count(*) FILTER (day < first_day))::INT AS missing_at_start,
    (count(*) FILTER (first_day IS NULL OR day BETWEEN first_day AND last_day))::INT AS missing_in_middle,
    (count(*) FILTER (day > last_day))::INT AS missing_at_end,
    list(day ORDER BY day)[:10] AS first_missing,
    CASE WHEN missing_in_middle > 0 THEN 'Scattered' WHEN missing_at_start > 0 AND missing_at_end > 0 THEN 'Complete'
        WHEN missing_at_start > 0 THEN 'Start' ELSE 'End' END AS missing_pattern
FROM {{file_gaps}} GROUP BY file_path, ticker
