SELECT f.ticker, f.date, f.period,
  (CAST(daily_return AS DOUBLE) - m.m_daily_return) / m.s_daily_return AS daily_return,
  (CAST(volatility_30d AS DOUBLE) - m.m_volatility_30d) / m.s_volatility_30d AS volatility_30d,
  (CAST(return_zscore AS DOUBLE) - m.m_return_zscore) / m.s_return_zscore AS return_zscore,
  (CAST(volatility_ratio AS DOUBLE) - m.m_volatility_ratio) / m.s_volatility_ratio AS volatility_ratio,
  (CAST(volume_zscore AS DOUBLE) - m.m_volume_zscore) / m.s_volume_zscore AS volume_zscore,
  (CAST(momentum_5d AS DOUBLE) - m.m_momentum_5d) / m.s_momentum_5d AS momentum_5d,
  (CAST(momentum_20d AS DOUBLE) - m.m_momentum_20d) / m.s_momentum_20d AS momentum_20d,
  (CAST(drawdown AS DOUBLE) - m.m_drawdown) / m.s_drawdown AS drawdown,
  (CAST(volume_ratio AS DOUBLE) - m.m_volume_ratio) / m.s_volume_ratio AS volume_ratio,
  (CAST(sector_avg_return AS DOUBLE) - m.m_sector_avg_return) / m.s_sector_avg_return AS sector_avg_return,
  (CAST(sector_avg_volatility AS DOUBLE) - m.m_sector_avg_volatility) / m.s_sector_avg_volatility AS sector_avg_volatility,
  (CAST(return_vs_sector AS DOUBLE) - m.m_return_vs_sector) / m.s_return_vs_sector AS return_vs_sector,
  (CAST(golden_cross AS DOUBLE) - m.m_golden_cross) / m.s_golden_cross AS golden_cross
FROM featured_table f CROSS JOIN (
  SELECT avg(CAST(daily_return AS DOUBLE)) AS m_daily_return, CASE WHEN stddev_pop(CAST(daily_return AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(daily_return AS DOUBLE)) END AS s_daily_return,
    avg(CAST(volatility_30d AS DOUBLE)) AS m_volatility_30d, CASE WHEN stddev_pop(CAST(volatility_30d AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(volatility_30d AS DOUBLE)) END AS s_volatility_30d,
    avg(CAST(return_zscore AS DOUBLE)) AS m_return_zscore, CASE WHEN stddev_pop(CAST(return_zscore AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(return_zscore AS DOUBLE)) END AS s_return_zscore,
    avg(CAST(volatility_ratio AS DOUBLE)) AS m_volatility_ratio, CASE WHEN stddev_pop(CAST(volatility_ratio AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(volatility_ratio AS DOUBLE)) END AS s_volatility_ratio,
    avg(CAST(volume_zscore AS DOUBLE)) AS m_volume_zscore, CASE WHEN stddev_pop(CAST(volume_zscore AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(volume_zscore AS DOUBLE)) END AS s_volume_zscore,
    avg(CAST(momentum_5d AS DOUBLE)) AS m_momentum_5d, CASE WHEN stddev_pop(CAST(momentum_5d AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(momentum_5d AS DOUBLE)) END AS s_momentum_5d,
    avg(CAST(momentum_20d AS DOUBLE)) AS m_momentum_20d, CASE WHEN stddev_pop(CAST(momentum_20d AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(momentum_20d AS DOUBLE)) END AS s_momentum_20d,
    avg(CAST(drawdown AS DOUBLE)) AS m_drawdown, CASE WHEN stddev_pop(CAST(drawdown AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(drawdown AS DOUBLE)) END AS s_drawdown,
    avg(CAST(volume_ratio AS DOUBLE)) AS m_volume_ratio, CASE WHEN stddev_pop(CAST(volume_ratio AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(volume_ratio AS DOUBLE)) END AS s_volume_ratio,
    avg(CAST(sector_avg_return AS DOUBLE)) AS m_sector_avg_return, CASE WHEN stddev_pop(CAST(sector_avg_return AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(sector_avg_return AS DOUBLE)) END AS s_sector_avg_return,
    avg(CAST(sector_avg_volatility AS DOUBLE)) AS m_sector_avg_volatility, CASE WHEN stddev_pop(CAST(sector_avg_volatility AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(sector_avg_volatility AS DOUBLE)) END AS s_sector_avg_volatility,
    avg(CAST(return_vs_sector AS DOUBLE)) AS m_return_vs_sector, CASE WHEN stddev_pop(CAST(return_vs_sector AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(return_vs_sector AS DOUBLE)) END AS s_return_vs_sector,
    avg(CAST(golden_cross AS DOUBLE)) AS m_golden_cross, CASE WHEN stddev_pop(CAST(golden_cross AS DOUBLE)) = 0 THEN 1e0 ELSE stddev_pop(CAST(golden_cross AS DOUBLE)) END AS s_golden_cross
  FROM featured_table WHERE period = 'baseline' HAVING count(*) > 0) m
