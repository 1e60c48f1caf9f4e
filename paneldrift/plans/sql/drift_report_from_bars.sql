SELECT * FROM drift_summary
