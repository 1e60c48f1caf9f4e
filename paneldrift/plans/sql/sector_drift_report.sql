-- ctes
sec_wide AS (SELECT sector AS g, period, daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore, momentum_5d, momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility, return_vs_sector, CAST(golden_cross AS DOUBLE) AS golden_cross FROM featured_table),
sec_long AS (
  UNPIVOT sec_wide ON daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore, momentum_5d, momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility, return_vs_sector, golden_cross
  INTO NAME feature VALUE value
),
sec_base AS (SELECT g, feature, value FROM sec_long WHERE period = 'baseline'),
sec_cur AS (SELECT l.g, l.period, l.feature, l.value FROM sec_long l JOIN tested_periods t USING (period)),
sec_pairs AS (
  SELECT c.g, c.period, c.feature, b.n AS n_baseline, c.n AS n_current
  FROM (SELECT g, period, feature, count(*) AS n FROM sec_cur GROUP BY 1, 2, 3) c
  JOIN (SELECT g, feature, count(*) AS n FROM sec_base GROUP BY 1, 2) b USING (g, feature)
),
sec_samples AS (
  SELECT p.g, p.period, b.feature, b.value, 1 AS is_base
  FROM sec_base b JOIN (SELECT DISTINCT g, period, feature FROM sec_pairs) p USING (g, feature)
  UNION ALL
  SELECT g, period, feature, value, 0 AS is_base FROM sec_cur
),
sec_pooled AS (SELECT g, period, feature, value, sum(is_base) AS cb, sum(1 - is_base) AS cc FROM sec_samples GROUP BY 1, 2, 3, 4),
sec_cdf AS (
  SELECT g, period, feature, value, sum(cb) OVER w AS cum_b, sum(cc) OVER w AS cum_c FROM sec_pooled
  WINDOW w AS (PARTITION BY g, period, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sec_ks AS (
  SELECT p.g, p.period, p.feature, p.n_baseline, p.n_current,
         max(abs(CAST(k.cum_b AS DOUBLE) / p.n_baseline - CAST(k.cum_c AS DOUBLE) / p.n_current)) AS ks_statistic
  FROM sec_cdf k JOIN sec_pairs p USING (g, period, feature)
  GROUP BY 1, 2, 3, 4, 5
),
sec_ks_p AS (
  SELECT *, CASE WHEN lam < 0.2 THEN 1e0 ELSE least(greatest(2e0 * (
      SELECT sum(CASE WHEN k % 2 = 1 THEN 1e0 ELSE -1e0 END * exp(-2e0 * k * k * lam * lam)) FROM range(1, 101) t(k)
    ), 0e0), 1e0) END AS p_value
  FROM (SELECT *, sqrt(ne) * ks_statistic + 1e0 / (6e0 * sqrt(ne)) + (sqrt(ne) * ks_statistic - 1e0) / (4e0 * ne) AS lam
        FROM (SELECT *, round(CAST(n_baseline AS DOUBLE) * n_current / (n_baseline + n_current)) AS ne FROM sec_ks))
),
sec_ranges AS (
  SELECT g, period, feature, n_baseline, n_current, least(blo, clo) AS lo, greatest(bhi, chi) AS hi FROM sec_pairs
  JOIN (SELECT g, feature, min(value) AS blo, max(value) AS bhi FROM sec_base GROUP BY 1, 2) USING (g, feature)
  JOIN (SELECT g, period, feature, min(value) AS clo, max(value) AS chi FROM sec_cur GROUP BY 1, 2, 3) USING (g, period, feature)
),
sec_binned AS (
  SELECT r.g, r.period, r.feature, s.is_base,
    CASE WHEN r.lo = r.hi THEN 9 ELSE
      (SELECT count(*) FROM range(1, 10) t(i) WHERE CAST(i AS DOUBLE) * ((r.hi - r.lo) / 1e1) + r.lo <= s.value) END AS bin
  FROM sec_ranges r JOIN sec_samples s USING (g, period, feature)
),
sec_hist AS (
  SELECT r.g, r.period, r.feature, g2.bin,
    CAST(coalesce(h.b, 0) AS DOUBLE) / r.n_baseline + 1e-6 AS bs, CAST(coalesce(h.c, 0) AS DOUBLE) / r.n_current + 1e-6 AS cs
  FROM sec_ranges r CROSS JOIN (SELECT range AS bin FROM range(10)) g2
  LEFT JOIN (SELECT g, period, feature, bin, sum(is_base) AS b, sum(1 - is_base) AS c FROM sec_binned GROUP BY 1, 2, 3, 4) h
    ON h.g = r.g AND h.period = r.period AND h.feature = r.feature AND h.bin = g2.bin
),
sec_psi AS (SELECT g, period, feature, sum((cs - bs) * ln(cs / bs)) AS psi FROM sec_hist GROUP BY 1, 2, 3)
SELECT k.g AS sector, k.period, max(k.n_current) AS n_samples, avg(k.ks_statistic) AS mean_ks_statistic, avg(p.psi) AS mean_psi,
  avg(CASE WHEN k.p_value < 0.05 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_ks,
  avg(CASE WHEN p.psi > 0.2 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_psi
FROM sec_ks_p k JOIN sec_psi p USING (g, period, feature)
GROUP BY k.g, k.period
