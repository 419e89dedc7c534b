SELECT DISTINCT coalesce(i.symbol, m.ticker) AS symbol, coalesce(i.long_name, 'Other') AS long_name,
    coalesce(i.country, 'Other') AS country,
    CASE WHEN i.country IN ('United States', 'United  States') THEN 'United States'
        WHEN i.country IN ('Brazil', 'Japan') THEN i.country ELSE 'Others' END AS country_group,
    m.ticker IS NOT NULL AS in_master, i.symbol IS NOT NULL AS in_instruments
FROM instruments i FULL JOIN master_tickers m ON i.symbol = m.ticker
WHERE coalesce(i.symbol, m.ticker) IS NOT NULL
