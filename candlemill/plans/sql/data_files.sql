-- Each landed data file as its header and its lines of fields.
SELECT file_path, ticker, cells[1] AS header, cells[2:] AS lines,
    coalesce(list_max([len(line) FOR line IN cells]) = len(cells[1]), false) AS readable
FROM (
    SELECT file_path, regexp_extract(file_path, '([^/]*)\.csv$', 1) AS ticker,
        [string_split(line, ',') FOR line IN regexp_split_to_array(csv_text, '\r?\n') IF line <> ''] AS cells
    FROM bar_files
    WHERE ends_with(file_path, '.csv')
        AND len([
            folder FOR folder IN string_split(file_path, '/')[:-2]
            IF folder = 'validation_results' OR starts_with(folder, '_')
        ]) = 0
)
