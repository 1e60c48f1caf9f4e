SELECT period, feature, bin, lo, hi, base_count, cur_count, base_share, cur_share FROM psi_histograms
