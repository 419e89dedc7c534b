SELECT range_no, line_id, file_name, trade_date, ticker, open_price, close_price
FROM {{usable_price_lines}}
JOIN (VALUES
    (1, '2023-03-31', '2023-04-04'), (2, '2023-04-03', '2023-04-05'), (3, '2023-04-04', '2023-04-06'),
    (4, '2023-04-05', '2023-04-07'), (5, '2023-04-06', '2023-04-08'), (6, '2023-04-07', 'infinity')
) ranges(range_no, low, high) ON trade_date > low::DATE AND trade_date < high::DATE
