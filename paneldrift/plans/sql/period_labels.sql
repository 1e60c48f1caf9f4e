SELECT d.date,
  coalesce((SELECT p.period FROM periods p WHERE d.date BETWEEN p.start_date AND p.end_date ORDER BY p.ord LIMIT 1), 'unknown') AS period,
  CAST(coalesce((SELECT p.drift_label FROM periods p WHERE d.date BETWEEN p.start_date AND p.end_date ORDER BY p.ord LIMIT 1), -1) AS INTEGER) AS drift_label
FROM (SELECT DISTINCT CAST(trade_date AS DATE) AS date FROM bars) d
