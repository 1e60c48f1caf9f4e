SELECT ticker, date,
  CASE WHEN stddev_samp(daily_return) OVER () > 0 THEN (daily_return - avg(daily_return) OVER ()) / stddev_samp(daily_return) OVER () ELSE 0 END AS daily_return,
  CASE WHEN stddev_samp(volatility_30d) OVER () > 0 THEN (volatility_30d - avg(volatility_30d) OVER ()) / stddev_samp(volatility_30d) OVER () ELSE 0 END AS volatility_30d,
  CASE WHEN stddev_samp(return_zscore) OVER () > 0 THEN (return_zscore - avg(return_zscore) OVER ()) / stddev_samp(return_zscore) OVER () ELSE 0 END AS return_zscore,
  CASE WHEN stddev_samp(volatility_ratio) OVER () > 0 THEN (volatility_ratio - avg(volatility_ratio) OVER ()) / stddev_samp(volatility_ratio) OVER () ELSE 0 END AS volatility_ratio,
  CASE WHEN stddev_samp(volume_zscore) OVER () > 0 THEN (volume_zscore - avg(volume_zscore) OVER ()) / stddev_samp(volume_zscore) OVER () ELSE 0 END AS volume_zscore,
  CASE WHEN stddev_samp(momentum_5d) OVER () > 0 THEN (momentum_5d - avg(momentum_5d) OVER ()) / stddev_samp(momentum_5d) OVER () ELSE 0 END AS momentum_5d,
  CASE WHEN stddev_samp(momentum_20d) OVER () > 0 THEN (momentum_20d - avg(momentum_20d) OVER ()) / stddev_samp(momentum_20d) OVER () ELSE 0 END AS momentum_20d,
  CASE WHEN stddev_samp(drawdown) OVER () > 0 THEN (drawdown - avg(drawdown) OVER ()) / stddev_samp(drawdown) OVER () ELSE 0 END AS drawdown,
  CASE WHEN stddev_samp(volume_ratio) OVER () > 0 THEN (volume_ratio - avg(volume_ratio) OVER ()) / stddev_samp(volume_ratio) OVER () ELSE 0 END AS volume_ratio,
  CASE WHEN stddev_samp(sector_avg_return) OVER () > 0 THEN (sector_avg_return - avg(sector_avg_return) OVER ()) / stddev_samp(sector_avg_return) OVER () ELSE 0 END AS sector_avg_return,
  CASE WHEN stddev_samp(sector_avg_volatility) OVER () > 0 THEN (sector_avg_volatility - avg(sector_avg_volatility) OVER ()) / stddev_samp(sector_avg_volatility) OVER () ELSE 0 END AS sector_avg_volatility,
  CASE WHEN stddev_samp(return_vs_sector) OVER () > 0 THEN (return_vs_sector - avg(return_vs_sector) OVER ()) / stddev_samp(return_vs_sector) OVER () ELSE 0 END AS return_vs_sector,
  CASE WHEN stddev_samp(golden_cross) OVER () > 0 THEN (golden_cross - avg(golden_cross) OVER ()) / stddev_samp(golden_cross) OVER () ELSE 0 END AS golden_cross
FROM featured_table
