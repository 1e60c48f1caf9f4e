-- ctes
hist_kept AS (SELECT regime, daily_return AS x FROM base_table WHERE daily_return >= -0.2 AND daily_return <= 0.2),
hist_stats AS (SELECT regime, min(x) AS lo, max(x) AS hi, avg(x) AS mean_return FROM hist_kept GROUP BY 1),
hist_binned AS (
  SELECT k.regime,
    CASE WHEN s.lo = s.hi THEN 99 ELSE
      (SELECT count(*) FROM range(1, 100) t(i) WHERE CAST(i AS DOUBLE) * ((s.hi - s.lo) / 1e2) + s.lo <= k.x) END AS bin
  FROM hist_kept k JOIN hist_stats s USING (regime)
),
hist_counts AS (SELECT regime, bin, count(*) AS cnt FROM hist_binned GROUP BY 1, 2)
SELECT s.regime, CAST(g.bin AS INTEGER) AS bin,
  CAST(g.bin AS DOUBLE) * ((s.hi - s.lo) / 1e2) + s.lo AS bin_low,
  CASE WHEN g.bin = 99 THEN s.hi ELSE CAST(g.bin + 1 AS DOUBLE) * ((s.hi - s.lo) / 1e2) + s.lo END AS bin_high,
  coalesce(c.cnt, 0) AS count, s.mean_return
FROM hist_stats s CROSS JOIN (SELECT range AS bin FROM range(100)) g
LEFT JOIN hist_counts c ON c.regime = s.regime AND c.bin = g.bin
