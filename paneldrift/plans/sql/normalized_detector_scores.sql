SELECT period, method, score, is_drift, norm FROM detector_norm
