SELECT symbol, coalesce(m.n, 0) AS master_rows, coalesce(w.n, 0) AS watch_rows, m.n IS NULL AS is_new
FROM (SELECT ticker AS symbol, count(*) AS n FROM master_tickers GROUP BY 1) m
FULL JOIN (SELECT symbol, count(*) AS n FROM watch_lists GROUP BY 1) w USING (symbol)
WHERE symbol IS NOT NULL
