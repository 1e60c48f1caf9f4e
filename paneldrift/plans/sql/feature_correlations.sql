SELECT 'daily_return' AS a, 'daily_return' AS b, CASE WHEN var_samp(daily_return) > 0 THEN 1e0 END AS r FROM base_table
UNION ALL SELECT 'daily_return' AS a, 'volatility_30d' AS b, CASE WHEN stddev_samp(daily_return) > 0 AND stddev_samp(volatility_30d) > 0 THEN greatest(least(corr(daily_return, volatility_30d), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'daily_return' AS a, 'ma_50' AS b, CASE WHEN stddev_samp(daily_return) > 0 AND stddev_samp(ma_50) > 0 THEN greatest(least(corr(daily_return, ma_50), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'daily_return' AS a, 'ma_200' AS b, CASE WHEN stddev_samp(daily_return) > 0 AND stddev_samp(ma_200) > 0 THEN greatest(least(corr(daily_return, ma_200), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'daily_return' AS a, 'golden_cross' AS b, CASE WHEN stddev_samp(daily_return) > 0 AND stddev_samp(golden_cross) > 0 THEN greatest(least(corr(daily_return, golden_cross), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'daily_return' AS a, 'volume' AS b, CASE WHEN stddev_samp(daily_return) > 0 AND stddev_samp(volume) > 0 THEN greatest(least(corr(daily_return, volume), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volatility_30d' AS a, 'daily_return' AS b, CASE WHEN stddev_samp(volatility_30d) > 0 AND stddev_samp(daily_return) > 0 THEN greatest(least(corr(volatility_30d, daily_return), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volatility_30d' AS a, 'volatility_30d' AS b, CASE WHEN var_samp(volatility_30d) > 0 THEN 1e0 END AS r FROM base_table
UNION ALL SELECT 'volatility_30d' AS a, 'ma_50' AS b, CASE WHEN stddev_samp(volatility_30d) > 0 AND stddev_samp(ma_50) > 0 THEN greatest(least(corr(volatility_30d, ma_50), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volatility_30d' AS a, 'ma_200' AS b, CASE WHEN stddev_samp(volatility_30d) > 0 AND stddev_samp(ma_200) > 0 THEN greatest(least(corr(volatility_30d, ma_200), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volatility_30d' AS a, 'golden_cross' AS b, CASE WHEN stddev_samp(volatility_30d) > 0 AND stddev_samp(golden_cross) > 0 THEN greatest(least(corr(volatility_30d, golden_cross), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volatility_30d' AS a, 'volume' AS b, CASE WHEN stddev_samp(volatility_30d) > 0 AND stddev_samp(volume) > 0 THEN greatest(least(corr(volatility_30d, volume), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_50' AS a, 'daily_return' AS b, CASE WHEN stddev_samp(ma_50) > 0 AND stddev_samp(daily_return) > 0 THEN greatest(least(corr(ma_50, daily_return), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_50' AS a, 'volatility_30d' AS b, CASE WHEN stddev_samp(ma_50) > 0 AND stddev_samp(volatility_30d) > 0 THEN greatest(least(corr(ma_50, volatility_30d), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_50' AS a, 'ma_50' AS b, CASE WHEN var_samp(ma_50) > 0 THEN 1e0 END AS r FROM base_table
UNION ALL SELECT 'ma_50' AS a, 'ma_200' AS b, CASE WHEN stddev_samp(ma_50) > 0 AND stddev_samp(ma_200) > 0 THEN greatest(least(corr(ma_50, ma_200), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_50' AS a, 'golden_cross' AS b, CASE WHEN stddev_samp(ma_50) > 0 AND stddev_samp(golden_cross) > 0 THEN greatest(least(corr(ma_50, golden_cross), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_50' AS a, 'volume' AS b, CASE WHEN stddev_samp(ma_50) > 0 AND stddev_samp(volume) > 0 THEN greatest(least(corr(ma_50, volume), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_200' AS a, 'daily_return' AS b, CASE WHEN stddev_samp(ma_200) > 0 AND stddev_samp(daily_return) > 0 THEN greatest(least(corr(ma_200, daily_return), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_200' AS a, 'volatility_30d' AS b, CASE WHEN stddev_samp(ma_200) > 0 AND stddev_samp(volatility_30d) > 0 THEN greatest(least(corr(ma_200, volatility_30d), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_200' AS a, 'ma_50' AS b, CASE WHEN stddev_samp(ma_200) > 0 AND stddev_samp(ma_50) > 0 THEN greatest(least(corr(ma_200, ma_50), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_200' AS a, 'ma_200' AS b, CASE WHEN var_samp(ma_200) > 0 THEN 1e0 END AS r FROM base_table
UNION ALL SELECT 'ma_200' AS a, 'golden_cross' AS b, CASE WHEN stddev_samp(ma_200) > 0 AND stddev_samp(golden_cross) > 0 THEN greatest(least(corr(ma_200, golden_cross), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'ma_200' AS a, 'volume' AS b, CASE WHEN stddev_samp(ma_200) > 0 AND stddev_samp(volume) > 0 THEN greatest(least(corr(ma_200, volume), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'golden_cross' AS a, 'daily_return' AS b, CASE WHEN stddev_samp(golden_cross) > 0 AND stddev_samp(daily_return) > 0 THEN greatest(least(corr(golden_cross, daily_return), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'golden_cross' AS a, 'volatility_30d' AS b, CASE WHEN stddev_samp(golden_cross) > 0 AND stddev_samp(volatility_30d) > 0 THEN greatest(least(corr(golden_cross, volatility_30d), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'golden_cross' AS a, 'ma_50' AS b, CASE WHEN stddev_samp(golden_cross) > 0 AND stddev_samp(ma_50) > 0 THEN greatest(least(corr(golden_cross, ma_50), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'golden_cross' AS a, 'ma_200' AS b, CASE WHEN stddev_samp(golden_cross) > 0 AND stddev_samp(ma_200) > 0 THEN greatest(least(corr(golden_cross, ma_200), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'golden_cross' AS a, 'golden_cross' AS b, CASE WHEN var_samp(golden_cross) > 0 THEN 1e0 END AS r FROM base_table
UNION ALL SELECT 'golden_cross' AS a, 'volume' AS b, CASE WHEN stddev_samp(golden_cross) > 0 AND stddev_samp(volume) > 0 THEN greatest(least(corr(golden_cross, volume), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volume' AS a, 'daily_return' AS b, CASE WHEN stddev_samp(volume) > 0 AND stddev_samp(daily_return) > 0 THEN greatest(least(corr(volume, daily_return), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volume' AS a, 'volatility_30d' AS b, CASE WHEN stddev_samp(volume) > 0 AND stddev_samp(volatility_30d) > 0 THEN greatest(least(corr(volume, volatility_30d), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volume' AS a, 'ma_50' AS b, CASE WHEN stddev_samp(volume) > 0 AND stddev_samp(ma_50) > 0 THEN greatest(least(corr(volume, ma_50), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volume' AS a, 'ma_200' AS b, CASE WHEN stddev_samp(volume) > 0 AND stddev_samp(ma_200) > 0 THEN greatest(least(corr(volume, ma_200), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volume' AS a, 'golden_cross' AS b, CASE WHEN stddev_samp(volume) > 0 AND stddev_samp(golden_cross) > 0 THEN greatest(least(corr(volume, golden_cross), 1e0), -1e0) END AS r FROM base_table
UNION ALL SELECT 'volume' AS a, 'volume' AS b, CASE WHEN var_samp(volume) > 0 THEN 1e0 END AS r FROM base_table
