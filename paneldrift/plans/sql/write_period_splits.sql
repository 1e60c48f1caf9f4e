SELECT 'all' AS split, period, drift_label, count(*) AS rows FROM structured_table GROUP BY 2, 3
UNION ALL SELECT 'baseline', period, drift_label, count(*) FROM structured_table WHERE period = 'baseline' GROUP BY 2, 3
UNION ALL SELECT 'drift', period, drift_label, count(*) FROM structured_table WHERE drift_label = 1 GROUP BY 2, 3
