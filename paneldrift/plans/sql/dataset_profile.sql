SELECT 'base' AS table_name, count(*) AS rows, 14 AS columns, count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date FROM base_table
UNION ALL SELECT 'structured', count(*), 19, count(DISTINCT ticker), min(date), max(date) FROM structured_table
