SELECT regime, count(*) AS rows FROM base_table GROUP BY 1 ORDER BY 2 DESC
