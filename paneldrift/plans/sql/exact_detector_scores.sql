SELECT period, method, score, is_drift FROM detector_scores_exact
