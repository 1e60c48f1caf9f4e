SELECT period, drift_label, count(*) AS rows FROM structured_table GROUP BY 1, 2
