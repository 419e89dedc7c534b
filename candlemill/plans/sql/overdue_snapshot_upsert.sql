SELECT processing_date, platform, count(*) AS overdue_count, strftime(processing_date, '%-m/%-d/%Y') AS date_label
FROM (
    SELECT *, (extracted_at AT TIME ZONE 'UTC')::DATE AS processing_date FROM work_tickets
    QUALIFY extracted_at = max(extracted_at) OVER (PARTITION BY processing_date)
)
WHERE deadline_status = 'Vencida' AND platform IS NOT NULL GROUP BY processing_date, platform
