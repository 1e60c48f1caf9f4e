SELECT method, f1 FROM detector_metrics
ORDER BY f1 DESC, CASE method WHEN 'ks' THEN 1 WHEN 'psi' THEN 2 ELSE 3 END LIMIT 1
