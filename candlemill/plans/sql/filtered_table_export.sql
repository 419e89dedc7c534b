SELECT * FROM archive_bars
WHERE sector IN ('Technology', 'Financials', 'Food, Drink & Farming') AND ticker IS NOT NULL
    AND bar_time >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AND volume > 0 AND dividends LIKE '0%'
