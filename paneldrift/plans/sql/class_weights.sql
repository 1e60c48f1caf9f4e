SELECT ticker, date, drift_label,
  CASE WHEN drift_label = 1 THEN CAST(sum(CASE WHEN drift_label = 0 THEN 1 ELSE 0 END) OVER () AS DOUBLE) / (sum(CASE WHEN drift_label = 1 THEN 1 ELSE 0 END) OVER () + 1) ELSE 1.0 END AS weight
FROM (SELECT ticker, date, drift_label, row_number() OVER (ORDER BY date, ticker) AS position, count(*) OVER () AS n
      FROM featured_table WHERE period = 'baseline') WHERE position <= floor(0.8 * n)
