-- ctes
sq_wide AS (
  SELECT sector, CAST(year(date) AS VARCHAR) || '-Q' || CAST(quarter(date) AS VARCHAR) AS quarter, period,
         daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore, momentum_5d,
         momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility, return_vs_sector,
         CAST(golden_cross AS DOUBLE) AS golden_cross
  FROM featured_table WHERE period <> 'baseline'
),
sq_base_wide AS (
  SELECT sector, daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore, momentum_5d,
         momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility, return_vs_sector,
         CAST(golden_cross AS DOUBLE) AS golden_cross
  FROM featured_table WHERE period = 'baseline'
),
sq_base AS (
  UNPIVOT sq_base_wide ON daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore,
    momentum_5d, momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility,
    return_vs_sector, golden_cross
  INTO NAME feature VALUE value
),
sq_long AS (
  UNPIVOT (SELECT * EXCLUDE (period) FROM sq_wide) ON daily_return, volatility_30d, return_zscore,
    volatility_ratio, volume_zscore, momentum_5d, momentum_20d, drawdown, volume_ratio, sector_avg_return,
    sector_avg_volatility, return_vs_sector, golden_cross
  INTO NAME feature VALUE value
),
sq_pairs AS (
  SELECT c.sector, c.quarter, c.feature, b.n AS n_baseline, c.n AS n_current
  FROM (SELECT sector, quarter, feature, count(*) AS n FROM sq_long GROUP BY 1, 2, 3) c
  JOIN (SELECT sector, feature, count(*) AS n FROM sq_base GROUP BY 1, 2) b USING (sector, feature)
),
sq_samples AS (
  SELECT p.sector, p.quarter, b.feature, b.value, 1 AS is_base
  FROM sq_base b JOIN (SELECT DISTINCT sector, quarter, feature FROM sq_pairs) p USING (sector, feature)
  UNION ALL
  SELECT sector, quarter, feature, value, 0 AS is_base FROM sq_long
),
sq_pooled AS (
  SELECT sector, quarter, feature, value, sum(is_base) AS cb, sum(1 - is_base) AS cc FROM sq_samples GROUP BY 1, 2, 3, 4
),
sq_cdf AS (
  SELECT sector, quarter, feature, value, sum(cb) OVER w AS cum_b, sum(cc) OVER w AS cum_c FROM sq_pooled
  WINDOW w AS (PARTITION BY sector, quarter, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
sq_ks AS (
  SELECT p.sector, p.quarter, p.feature, p.n_baseline, p.n_current,
         max(abs(CAST(k.cum_b AS DOUBLE) / p.n_baseline - CAST(k.cum_c AS DOUBLE) / p.n_current)) AS ks_statistic
  FROM sq_cdf k JOIN sq_pairs p USING (sector, quarter, feature)
  GROUP BY 1, 2, 3, 4, 5
),
sq_ks_p AS (
  SELECT *, CASE WHEN lam < 0.2 THEN 1e0 ELSE least(greatest(2e0 * (
      SELECT sum(CASE WHEN k % 2 = 1 THEN 1e0 ELSE -1e0 END * exp(-2e0 * k * k * lam * lam)) FROM range(1, 101) t(k)
    ), 0e0), 1e0) END AS p_value
  FROM (SELECT *, sqrt(ne) * ks_statistic + 1e0 / (6e0 * sqrt(ne)) + (sqrt(ne) * ks_statistic - 1e0) / (4e0 * ne) AS lam
        FROM (SELECT *, round(CAST(n_baseline AS DOUBLE) * n_current / (n_baseline + n_current)) AS ne FROM sq_ks))
),
sq_ranges AS (
  SELECT sector, quarter, feature, n_baseline, n_current, least(blo, clo) AS lo, greatest(bhi, chi) AS hi FROM sq_pairs
  JOIN (SELECT sector, feature, min(value) AS blo, max(value) AS bhi FROM sq_base GROUP BY 1, 2) USING (sector, feature)
  JOIN (SELECT sector, quarter, feature, min(value) AS clo, max(value) AS chi FROM sq_long GROUP BY 1, 2, 3) USING (sector, quarter, feature)
),
sq_binned AS (
  SELECT r.sector, r.quarter, r.feature, s.is_base,
    CASE WHEN r.lo = r.hi THEN 9 ELSE
      (SELECT count(*) FROM range(1, 10) t(i) WHERE CAST(i AS DOUBLE) * ((r.hi - r.lo) / 1e1) + r.lo <= s.value) END AS bin
  FROM sq_ranges r JOIN sq_samples s USING (sector, quarter, feature)
),
sq_hist AS (
  SELECT r.sector, r.quarter, r.feature, g2.bin,
    CAST(coalesce(h.b, 0) AS DOUBLE) / r.n_baseline + 1e-6 AS bs, CAST(coalesce(h.c, 0) AS DOUBLE) / r.n_current + 1e-6 AS cs
  FROM sq_ranges r CROSS JOIN (SELECT range AS bin FROM range(10)) g2
  LEFT JOIN (SELECT sector, quarter, feature, bin, sum(is_base) AS b, sum(1 - is_base) AS c FROM sq_binned GROUP BY 1, 2, 3, 4) h
    ON h.sector = r.sector AND h.quarter = r.quarter AND h.feature = r.feature AND h.bin = g2.bin
),
sq_psi AS (SELECT sector, quarter, feature, sum((cs - bs) * ln(cs / bs)) AS psi FROM sq_hist GROUP BY 1, 2, 3),
sq_periods AS (SELECT sector, quarter, string_agg(DISTINCT period, ',' ORDER BY period) AS periods FROM sq_wide GROUP BY 1, 2)
SELECT k.sector, k.quarter, q.periods, max(k.n_current) AS n_samples,
  avg(k.ks_statistic) AS mean_ks_statistic, avg(p.psi) AS mean_psi,
  avg(CASE WHEN k.p_value < 0.05 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_ks,
  avg(CASE WHEN p.psi > 0.2 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_psi,
  avg(CASE WHEN k.p_value < 0.05 THEN 1e0 ELSE 0e0 END) > 0.5 AS drift_detected_ks,
  avg(CASE WHEN p.psi > 0.2 THEN 1e0 ELSE 0e0 END) > 0.5 AS drift_detected_psi
FROM sq_ks_p k JOIN sq_psi p USING (sector, quarter, feature) JOIN sq_periods q USING (sector, quarter)
GROUP BY k.sector, k.quarter, q.periods
