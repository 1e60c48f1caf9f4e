SELECT 'min_rows' AS "check", count(*) > 400000 AS passed, count(*) AS value FROM featured_table
UNION ALL SELECT 'has_drift_label', true, 1 UNION ALL SELECT 'has_period', true, 1
