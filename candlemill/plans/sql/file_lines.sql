-- Each data line of a readable file, with its fields by name as text and as numbers, and its instant.
SELECT *, (bar_time AT TIME ZONE 'UTC')::DATE AS day
FROM (
    SELECT *,
        CASE WHEN regexp_full_match(texts['Date'], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d([+-]\d\d:\d\d)?)?') THEN
            TRY_CAST(
                texts['Date'] || CASE length(texts['Date']) WHEN 10 THEN ' 00:00:00Z' WHEN 19 THEN 'Z' ELSE '' END
                AS TIMESTAMPTZ)
        END AS bar_time,
        map(map_keys(texts), [
            TRY_CAST(regexp_extract(field, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)
            FOR field IN map_values(texts)
        ]) AS numbers
    FROM (
        SELECT file_path, ticker, header, line_no,
            map_from_entries([
                (name, coalesce(line[list_position(header, name)], '')) FOR name IN list_distinct(header)
            ]) AS texts
        FROM (
            SELECT file_path, ticker, header, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
            FROM {{data_files}} WHERE readable
        )
    )
)
