-- ctes
score_rows AS (SELECT period, round(volatility_ratio, 9) AS s, drift_label AS y FROM featured_table WHERE drift_label IN (0, 1)),
score_groups AS (SELECT period AS grp, s, y FROM score_rows UNION ALL SELECT 'all' AS grp, s, y FROM score_rows),
score_counts AS (SELECT grp, s, sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN y = 1 THEN 0 ELSE 1 END) AS neg FROM score_groups GROUP BY 1, 2),
score_cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         sum(pos) OVER (PARTITION BY grp) AS tot_pos, sum(neg) OVER (PARTITION BY grp) AS tot_neg
  FROM score_counts WINDOW w AS (PARTITION BY grp ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
score_metrics AS (
  SELECT grp AS period, CAST(max(tot_pos) + max(tot_neg) AS BIGINT) AS rows, CAST(max(tot_pos) AS BIGINT) AS positives,
    CASE WHEN max(tot_pos) = 0 OR max(tot_neg) = 0 THEN 0e0
         ELSE sum(pos * (cum_neg - neg + neg / 2e0)) / (CAST(max(tot_pos) AS DOUBLE) * max(tot_neg)) END AS auc,
    CASE WHEN max(tot_pos) = 0 OR max(tot_neg) = 0 THEN 0e0
         ELSE sum(CASE WHEN pos > 0 THEN pos * CAST(tot_pos - cum_pos + pos AS DOUBLE) / (tot_pos - cum_pos + pos + tot_neg - cum_neg + neg) ELSE 0 END) / max(tot_pos) END AS ap
  FROM score_cum GROUP BY grp
)
SELECT period, rows, positives, auc FROM score_metrics
