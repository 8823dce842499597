-- Winning candidate per run by unweighted mean fold score (a failed fold voids the mean).
WITH c AS (
  SELECT run_id, candidate, any_value(metric) AS metric,
         CASE WHEN count(*) FILTER (WHERE score IS NULL) = 0 THEN avg(score) END AS mean_score
  FROM search_trials GROUP BY run_id, candidate),
r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY mean_score DESC NULLS LAST, candidate) AS k,
         count(*) OVER (PARTITION BY run_id) AS n_candidates
  FROM c)
SELECT run_id, metric, CAST(n_candidates AS INTEGER) AS n_candidates,
       CASE WHEN mean_score IS NOT NULL THEN candidate END AS best_candidate, mean_score AS best_score
FROM r WHERE k = 1
