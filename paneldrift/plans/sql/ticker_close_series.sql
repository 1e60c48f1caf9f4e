SELECT b.date, b.close, b.volatility_30d,
  (SELECT p.period FROM periods p WHERE p.drift_label = 1 AND b.date BETWEEN p.start_date AND p.end_date ORDER BY p.ord LIMIT 1) AS span
FROM base_table b WHERE b.ticker = 'ZKV' ORDER BY b.date
