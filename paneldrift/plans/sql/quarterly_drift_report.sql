-- ctes
qd_wide AS (
  SELECT CAST(year(date) AS VARCHAR) || '-Q' || CAST(quarter(date) AS VARCHAR) AS quarter, period,
         daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore, momentum_5d,
         momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility, return_vs_sector,
         CAST(golden_cross AS DOUBLE) AS golden_cross
  FROM featured_table WHERE period <> 'baseline'
),
qd_long AS (
  UNPIVOT (SELECT * EXCLUDE (period) FROM qd_wide) ON daily_return, volatility_30d, return_zscore,
    volatility_ratio, volume_zscore, momentum_5d, momentum_20d, drawdown, volume_ratio, sector_avg_return,
    sector_avg_volatility, return_vs_sector, golden_cross
  INTO NAME feature VALUE value
),
qd_pairs AS (
  SELECT c.quarter, c.feature, b.n AS n_baseline, c.n AS n_current
  FROM (SELECT quarter, feature, count(*) AS n FROM qd_long GROUP BY 1, 2) c
  JOIN (SELECT feature, count(*) AS n FROM base_values GROUP BY 1) b USING (feature)
),
qd_samples AS (
  SELECT p.quarter, b.feature, b.value, 1 AS is_base
  FROM base_values b JOIN (SELECT DISTINCT quarter, feature FROM qd_pairs) p USING (feature)
  UNION ALL
  SELECT quarter, feature, value, 0 AS is_base FROM qd_long
),
qd_pooled AS (
  SELECT quarter, feature, value, sum(is_base) AS cb, sum(1 - is_base) AS cc FROM qd_samples GROUP BY 1, 2, 3
),
qd_cdf AS (
  SELECT quarter, feature, value, sum(cb) OVER w AS cum_b, sum(cc) OVER w AS cum_c FROM qd_pooled
  WINDOW w AS (PARTITION BY quarter, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
qd_ks AS (
  SELECT p.quarter, p.feature, p.n_baseline, p.n_current,
         max(abs(CAST(k.cum_b AS DOUBLE) / p.n_baseline - CAST(k.cum_c AS DOUBLE) / p.n_current)) AS ks_statistic
  FROM qd_cdf k JOIN qd_pairs p USING (quarter, feature)
  GROUP BY 1, 2, 3, 4
),
qd_ks_p AS (
  SELECT *, CASE WHEN lam < 0.2 THEN 1e0 ELSE least(greatest(2e0 * (
      SELECT sum(CASE WHEN k % 2 = 1 THEN 1e0 ELSE -1e0 END * exp(-2e0 * k * k * lam * lam)) FROM range(1, 101) t(k)
    ), 0e0), 1e0) END AS p_value
  FROM (SELECT *, sqrt(ne) * ks_statistic + 1e0 / (6e0 * sqrt(ne)) + (sqrt(ne) * ks_statistic - 1e0) / (4e0 * ne) AS lam
        FROM (SELECT *, round(CAST(n_baseline AS DOUBLE) * n_current / (n_baseline + n_current)) AS ne FROM qd_ks))
),
qd_ranges AS (
  SELECT quarter, feature, n_baseline, n_current, least(blo, clo) AS lo, greatest(bhi, chi) AS hi FROM qd_pairs
  JOIN (SELECT feature, min(value) AS blo, max(value) AS bhi FROM base_values GROUP BY 1) USING (feature)
  JOIN (SELECT quarter, feature, min(value) AS clo, max(value) AS chi FROM qd_long GROUP BY 1, 2) USING (quarter, feature)
),
qd_binned AS (
  SELECT r.quarter, r.feature, s.is_base,
    CASE WHEN r.lo = r.hi THEN 9 ELSE
      (SELECT count(*) FROM range(1, 10) t(i) WHERE CAST(i AS DOUBLE) * ((r.hi - r.lo) / 1e1) + r.lo <= s.value) END AS bin
  FROM qd_ranges r JOIN qd_samples s USING (quarter, feature)
),
qd_hist AS (
  SELECT r.quarter, r.feature, g2.bin,
    CAST(coalesce(h.b, 0) AS DOUBLE) / r.n_baseline + 1e-6 AS bs, CAST(coalesce(h.c, 0) AS DOUBLE) / r.n_current + 1e-6 AS cs
  FROM qd_ranges r CROSS JOIN (SELECT range AS bin FROM range(10)) g2
  LEFT JOIN (SELECT quarter, feature, bin, sum(is_base) AS b, sum(1 - is_base) AS c FROM qd_binned GROUP BY 1, 2, 3) h
    ON h.quarter = r.quarter AND h.feature = r.feature AND h.bin = g2.bin
),
qd_psi AS (SELECT quarter, feature, sum((cs - bs) * ln(cs / bs)) AS psi FROM qd_hist GROUP BY 1, 2),
qd_periods AS (SELECT quarter, string_agg(DISTINCT period, ',' ORDER BY period) AS periods FROM qd_wide GROUP BY 1)
SELECT k.quarter, q.periods, max(k.n_current) AS n_samples,
  avg(k.ks_statistic) AS mean_ks_statistic, avg(p.psi) AS mean_psi,
  avg(CASE WHEN k.p_value < 0.05 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_ks,
  avg(CASE WHEN p.psi > 0.2 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_psi,
  avg(CASE WHEN k.p_value < 0.05 THEN 1e0 ELSE 0e0 END) > 0.5 AS drift_detected_ks,
  avg(CASE WHEN p.psi > 0.2 THEN 1e0 ELSE 0e0 END) > 0.5 AS drift_detected_psi
FROM qd_ks_p k JOIN qd_psi p USING (quarter, feature) JOIN qd_periods q USING (quarter)
GROUP BY k.quarter, q.periods
