SELECT ticker, date, daily_return, volatility_30d, return_zscore, volatility_ratio, volume_zscore, momentum_5d,
  momentum_20d, drawdown, volume_ratio, sector_avg_return, sector_avg_volatility, return_vs_sector, golden_cross
FROM featured_table WHERE period = 'baseline'
