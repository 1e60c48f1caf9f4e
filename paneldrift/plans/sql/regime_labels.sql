SELECT d.date,
  coalesce((SELECT r.regime FROM regimes r WHERE r.before_date IS NOT NULL AND r.before_date > d.date ORDER BY r.ord LIMIT 1),
           (SELECT r.regime FROM regimes r WHERE r.before_date IS NULL ORDER BY r.ord LIMIT 1)) AS regime
FROM (SELECT DISTINCT CAST(trade_date AS DATE) AS date FROM bars) d
