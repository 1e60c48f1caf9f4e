SELECT drift_label, count(*) AS rows FROM featured_table GROUP BY 1 ORDER BY 2 DESC
