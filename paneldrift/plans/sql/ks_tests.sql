SELECT period, feature, ks_statistic, p_value, p_value < 0.05 AS drift FROM ks_tests
