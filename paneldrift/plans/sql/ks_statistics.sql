SELECT period, feature, n_baseline, n_current, ks_statistic FROM ks_statistics
