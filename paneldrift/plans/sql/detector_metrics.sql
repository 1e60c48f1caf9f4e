SELECT * FROM detector_metrics
