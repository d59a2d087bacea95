-- Lowest non-null error per run and unit from the latest score of each candidate.
WITH cur AS (
  SELECT run_id, location, candidate_id,
    arg_max_null(features, scored_at) AS features, arg_max_null(rmsle, scored_at) AS rmsle
  FROM candidate_scores GROUP BY run_id, location, candidate_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, location ORDER BY rmsle, candidate_id) AS rn
  FROM cur WHERE rmsle IS NOT NULL
),
units AS (SELECT DISTINCT run_id, location FROM cur)
SELECT u.run_id, u.location, r.candidate_id,
  coalesce(r.features, ['month', 'weekday', 'day']) AS features, r.rmsle
FROM units u LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (run_id, location)
