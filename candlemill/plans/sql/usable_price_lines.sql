-- The price lines with four fields, a valid date and a ticker.
SELECT line_id, file_name, fields[2] AS ticker,
    TRY_CAST(regexp_extract(fields[1], '^\d{4}-\d\d-\d\d') AS DATE) AS trade_date,
    TRY_CAST(regexp_extract(fields[3], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS open_price,
    TRY_CAST(regexp_extract(fields[4], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) AS close_price
FROM (SELECT *, string_split(line_text, ',') AS fields FROM price_lines)
WHERE len(fields) = 4 AND ticker <> '' AND trade_date IS NOT NULL
