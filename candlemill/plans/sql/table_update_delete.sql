SELECT * REPLACE (CASE WHEN sector = 'Financials' THEN 'Financial Services' ELSE sector END AS sector)
FROM archive_bars WHERE volume IS DISTINCT FROM 0
