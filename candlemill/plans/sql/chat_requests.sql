-- The ticker and period of each chat request that can be understood.
WITH split AS (
    SELECT request_id, (asked_at AT TIME ZONE 'UTC')::DATE AS today,
        [trim(piece, ' ') FOR piece IN string_split(request_text, ',')] AS pieces,
        coalesce(pieces[2], '') = '' OR request_text ILIKE '%default date range%' AS is_default
    FROM data_requests WHERE origin = 'chat' AND request_text IS NOT NULL
)
SELECT request_id, upper(pieces[1]) AS ticker,
    CASE WHEN is_default THEN (date_trunc('month', today) - INTERVAL 1 MONTH)::DATE
        ELSE TRY_CAST(pieces[2][:10] AS DATE) END AS start_date,
    CASE WHEN is_default OR length(pieces[2]) = 10 THEN today ELSE TRY_CAST(pieces[2][15:] AS DATE) END AS end_date
FROM split
WHERE (is_default OR regexp_full_match(pieces[2], '\d{4}-\d\d-\d\d( to \d{4}-\d\d-\d\d)?'))
    AND start_date IS NOT NULL AND end_date IS NOT NULL
