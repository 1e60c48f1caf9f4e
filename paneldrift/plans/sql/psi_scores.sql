SELECT period, feature, psi, psi > 0.2 AS drift,
  CASE WHEN psi < 0.1 THEN 'none' WHEN psi <= 0.2 THEN 'moderate' ELSE 'significant' END AS band FROM psi_scores
