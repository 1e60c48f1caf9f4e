-- Feature samples of the baseline and each tested period (after panel_ctes):
-- long_values(period, feature, value), base_values, cur_values, sample_pairs.
feature_wide AS (
  SELECT period, daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore,
         momentum_5d, momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility,
         return_vs_sector, CAST(golden_cross AS DOUBLE) AS golden_cross
  FROM featured_table
),
long_values AS (
  UNPIVOT feature_wide ON daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore,
    momentum_5d, momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility,
    return_vs_sector, golden_cross
  INTO NAME feature VALUE value
),
tested_periods AS (SELECT period, drift_label FROM periods WHERE period <> 'baseline'),
base_values AS (SELECT feature, value FROM long_values WHERE period = 'baseline'),
cur_values AS (SELECT l.period, l.feature, l.value FROM long_values l JOIN tested_periods t USING (period)),
sample_pairs AS (
  SELECT c.period, c.feature, b.n AS n_baseline, c.n AS n_current
  FROM (SELECT period, feature, count(*) AS n FROM cur_values GROUP BY 1, 2) c
  JOIN (SELECT feature, count(*) AS n FROM base_values GROUP BY 1) b USING (feature)
),
ks_pooled AS (
  SELECT period, feature, value, sum(is_base) AS cb, sum(1 - is_base) AS cc FROM (
    SELECT p.period, b.feature, b.value, 1 AS is_base
    FROM base_values b JOIN (SELECT DISTINCT period, feature FROM sample_pairs) p USING (feature)
    UNION ALL
    SELECT period, feature, value, 0 AS is_base FROM cur_values
  ) GROUP BY 1, 2, 3
),
ks_cdf AS (
  SELECT period, feature, value,
         sum(cb) OVER w AS cum_b, sum(cc) OVER w AS cum_c
  FROM ks_pooled
  WINDOW w AS (PARTITION BY period, feature ORDER BY value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
ks_statistics AS (
  SELECT p.period, p.feature, p.n_baseline, p.n_current,
         max(abs(CAST(k.cum_b AS DOUBLE) / p.n_baseline - CAST(k.cum_c AS DOUBLE) / p.n_current)) AS ks_statistic
  FROM ks_cdf k JOIN sample_pairs p USING (period, feature)
  GROUP BY p.period, p.feature, p.n_baseline, p.n_current
),
psi_ranges AS (
  SELECT p.period, p.feature, p.n_baseline, p.n_current,
         least(bm.lo, cm.lo) AS lo, greatest(bm.hi, cm.hi) AS hi
  FROM sample_pairs p
  JOIN (SELECT feature, min(value) AS lo, max(value) AS hi FROM base_values GROUP BY 1) bm USING (feature)
  JOIN (SELECT period, feature, min(value) AS lo, max(value) AS hi FROM cur_values GROUP BY 1, 2) cm USING (period, feature)
),
psi_binned AS (
  SELECT r.period, r.feature, s.is_base,
         CASE WHEN r.lo = r.hi THEN 9 ELSE
           CAST(1e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(2e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(3e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(4e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(5e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(6e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(7e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(8e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER)
         + CAST(9e0 * ((r.hi - r.lo) / 1e1) + r.lo <= s.value AS INTEGER) END AS bin
  FROM psi_ranges r JOIN (
    SELECT p.period, b.feature, b.value, 1 AS is_base
    FROM base_values b JOIN (SELECT DISTINCT period, feature FROM sample_pairs) p USING (feature)
    UNION ALL
    SELECT period, feature, value, 0 FROM cur_values
  ) s USING (period, feature)
),
psi_histograms AS (
  SELECT r.period, r.feature, CAST(g.bin AS INTEGER) AS bin, r.lo, r.hi,
         coalesce(h.base_count, 0) AS base_count, coalesce(h.cur_count, 0) AS cur_count,
         CAST(coalesce(h.base_count, 0) AS DOUBLE) / r.n_baseline + 1e-6 AS base_share,
         CAST(coalesce(h.cur_count, 0) AS DOUBLE) / r.n_current + 1e-6 AS cur_share
  FROM psi_ranges r CROSS JOIN (SELECT range AS bin FROM range(10)) g
  LEFT JOIN (SELECT period, feature, bin, sum(is_base) AS base_count, sum(1 - is_base) AS cur_count
             FROM psi_binned GROUP BY 1, 2, 3) h
    ON h.period = r.period AND h.feature = r.feature AND h.bin = g.bin
),
psi_scores AS (
  SELECT period, feature, sum((cur_share - base_share) * ln(cur_share / base_share)) AS psi
  FROM psi_histograms GROUP BY 1, 2
)
