-- ctes
prof_values AS (SELECT feature, value FROM long_values WHERE period = 'baseline'),
prof_stats AS (SELECT feature, count(*) AS n, min(value) AS lo, max(value) AS hi, count(DISTINCT value) AS distinct_values FROM prof_values GROUP BY 1),
prof_bins AS (
  SELECT v.feature,
    CASE WHEN s.lo = s.hi THEN 9 ELSE
      (SELECT count(*) FROM range(1, 10) t(i) WHERE CAST(i AS DOUBLE) * ((s.hi - s.lo) / 1e1) + s.lo <= v.value) END AS bin
  FROM prof_values v JOIN prof_stats s USING (feature)
),
prof_grid AS (
  SELECT s.feature, g.bin, coalesce(c.cnt, 0) AS cnt
  FROM prof_stats s CROSS JOIN (SELECT range AS bin FROM range(10)) g
  LEFT JOIN (SELECT feature, bin, count(*) AS cnt FROM prof_bins GROUP BY 1, 2) c ON c.feature = s.feature AND c.bin = g.bin
)
SELECT s.feature, CAST(CASE s.feature
  WHEN 'daily_return' THEN 1
  WHEN 'volatility_30d' THEN 2
  WHEN 'return_zscore' THEN 3
  WHEN 'volatility_ratio' THEN 4
  WHEN 'volume_zscore' THEN 5
  WHEN 'momentum_5d' THEN 6
  WHEN 'momentum_20d' THEN 7
  WHEN 'drawdown' THEN 8
  WHEN 'volume_ratio' THEN 9
  WHEN 'sector_avg_return' THEN 10
  WHEN 'sector_avg_volatility' THEN 11
  WHEN 'return_vs_sector' THEN 12
  WHEN 'golden_cross' THEN 13 END AS INTEGER) AS position,
  s.n, s.lo, s.hi,
  (SELECT list(CAST(g.cnt AS BIGINT) ORDER BY g.bin) FROM prof_grid g WHERE g.feature = s.feature) AS bin_counts,
  s.distinct_values
FROM prof_stats s
