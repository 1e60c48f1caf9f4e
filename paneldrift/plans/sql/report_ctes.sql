-- Tests, summaries and detector comparison over the samples (after drift_samples_ctes):
-- ks_tests, drift_summary, detector_scores_exact, detector_norm, detector_metrics.
ks_effective AS (
  SELECT *, round(CAST(n_baseline AS DOUBLE) * n_current / (n_baseline + n_current)) AS ne FROM ks_statistics
),
ks_lambda AS (
  SELECT *, sqrt(ne) * ks_statistic + 1e0 / (6e0 * sqrt(ne)) + (sqrt(ne) * ks_statistic - 1e0) / (4e0 * ne) AS lam
  FROM ks_effective
),
ks_tests AS (
  SELECT period, feature, n_baseline, n_current, ks_statistic,
    CASE WHEN lam < 0.2 THEN 1e0 ELSE least(greatest(2e0 * (
      SELECT sum(CASE WHEN k % 2 = 1 THEN 1e0 ELSE -1e0 END * exp(-2e0 * k * k * lam * lam)) FROM range(1, 101) t(k)
    ), 0e0), 1e0) END AS p_value
  FROM ks_lambda
),
drift_summary AS (
  SELECT k.period, t.drift_label, max(k.n_current) AS n_samples,
    avg(k.ks_statistic) AS mean_ks_statistic, avg(p.psi) AS mean_psi,
    avg(CASE WHEN k.p_value < 0.05 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_ks,
    avg(CASE WHEN p.psi > 0.2 THEN 1e0 ELSE 0e0 END) AS pct_features_drift_psi,
    avg(CASE WHEN k.p_value < 0.05 THEN 1e0 ELSE 0e0 END) > 0.5 AS drift_detected_ks,
    avg(CASE WHEN p.psi > 0.2 THEN 1e0 ELSE 0e0 END) > 0.5 AS drift_detected_psi
  FROM ks_tests k JOIN psi_scores p USING (period, feature) JOIN tested_periods t USING (period)
  GROUP BY k.period, t.drift_label
),
detector_scores_exact AS (
  SELECT period, 'ks' AS method, mean_ks_statistic AS score, drift_label AS is_drift FROM drift_summary
  UNION ALL
  SELECT period, 'psi' AS method, mean_psi AS score, drift_label AS is_drift FROM drift_summary
),
detector_norm AS (
  SELECT *, (score - min(score) OVER (PARTITION BY method))
            / (max(score) OVER (PARTITION BY method) - min(score) OVER (PARTITION BY method) + 1e-9) AS norm
  FROM detector_scores_exact
),
detector_counts AS (
  SELECT method,
    count(*) FILTER (WHERE norm > 0.5 AND is_drift = 1) AS tp,
    count(*) FILTER (WHERE norm > 0.5 AND is_drift <> 1) AS fp,
    count(*) FILTER (WHERE norm <= 0.5 AND is_drift <> 1) AS tn,
    count(*) FILTER (WHERE norm <= 0.5 AND is_drift = 1) AS fn
  FROM detector_norm GROUP BY method
),
detector_rates AS (
  SELECT *, tp / (tp + fn + 1e-9) AS detection_rate, fp / (fp + tn + 1e-9) AS false_positive_rate,
         tp / (tp + fp + 1e-9) AS precision
  FROM detector_counts
),
detector_metrics AS (
  SELECT method, tp, fp, tn, fn, detection_rate, false_positive_rate, precision,
         2e0 * precision * detection_rate / (precision + detection_rate + 1e-9) AS f1
  FROM detector_rates
)
