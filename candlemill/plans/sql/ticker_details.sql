-- One sector and company name per symbol.
SELECT symbol AS ticker, min(sector) AS sector, min(long_name) AS company_name FROM instruments GROUP BY symbol
