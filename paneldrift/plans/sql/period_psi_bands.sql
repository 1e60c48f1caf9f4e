SELECT period, count(*) AS features,
  count(*) FILTER (WHERE psi < 0.1) AS "none",
  count(*) FILTER (WHERE psi >= 0.1 AND psi <= 0.2) AS moderate,
  count(*) FILTER (WHERE psi > 0.2) AS significant,
  avg(psi) AS mean_psi
FROM psi_scores GROUP BY period
