SELECT sector, avg(daily_return) AS mean_return, avg(daily_return) < 0 AS negative
FROM base_table WHERE regime = 'bear' GROUP BY 1 ORDER BY 2
