SELECT sector, date, count(*) AS members, avg(daily_return) AS sector_avg_return, avg(volatility_30d) AS sector_avg_volatility
FROM structured_table GROUP BY 1, 2
