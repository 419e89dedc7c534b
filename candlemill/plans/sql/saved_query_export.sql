WITH matched AS (
    SELECT request_id, asked_at, regexp_extract(
        trim(regexp_replace(request_text, ' +', ' ', 'g')),
        '^SELECT (\*|(?:(?:Ticker|Date|Open|High|Low|Close|Volume) ?, ?)*(?:Ticker|Date|Open|High|Low|Close|Volume)) '
        || 'FROM bars WHERE Date BETWEEN (\d{4}-\d\d-\d\d|''\d{4}-\d\d-\d\d'') AND (\d{4}-\d\d-\d\d|''\d{4}-\d\d-\d\d'')'
        || '(?: AND Ticker IN ?\(((?: ?(?:''[^'',()]*''|[^'',() ]+) ?,)* ?(?:''[^'',()]*''|[^'',() ]+) ?)\))?'
        || ' ORDER BY Date DESC LIMIT (\d+)$',
        ['selected', 'first_day', 'last_day', 'listed', 'most']) AS part
    FROM data_requests WHERE origin = 'builder'
), queries AS (
    SELECT request_id, asked_at, part.listed = '' AS wants_all, TRY_CAST(part.most AS HUGEINT) AS most,
        CASE WHEN part.selected = '*' THEN 7 ELSE len(string_split(part.selected, ',')) END AS width,
        TRY_CAST(trim(part.first_day, '''') AS DATE) AS first_day,
        TRY_CAST(trim(part.last_day, '''') AS DATE) AS last_day,
        [trim(trim(item), '''') FOR item IN string_split(part.listed, ',')] AS tickers,
        first_day IS NOT NULL AND last_day IS NOT NULL AS is_valid
    FROM matched
), bars AS {{clean_bars}},
hits AS (
    SELECT request_id FROM queries JOIN bars ON trade_date BETWEEN first_day AND last_day WHERE wants_all
    UNION ALL
    SELECT request_id
    FROM (SELECT request_id, first_day, last_day, unnest(list_distinct(tickers)) AS ticker FROM queries WHERE NOT wants_all)
    JOIN bars USING (ticker) WHERE trade_date BETWEEN first_day AND last_day
)
SELECT request_id, is_valid, CASE WHEN is_valid THEN least(coalesce(found, 0), most)::BIGINT END AS row_count,
    CASE WHEN is_valid THEN width::INT END AS column_count,
    10 * row_count * column_count AS estimated_bytes, estimated_bytes * 0.15::DOUBLE AS compressed_bytes,
    is_valid AND row_number() OVER (PARTITION BY is_valid ORDER BY asked_at DESC, request_id DESC) = 1 AS exported
FROM queries LEFT JOIN (SELECT request_id, count(*) AS found FROM hits GROUP BY request_id) USING (request_id)
