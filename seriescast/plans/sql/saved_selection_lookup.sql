-- Saved selection of run 62 per unit, else the default list.
WITH cur AS (
  SELECT run_id, location, candidate_id,
    arg_max_null(features, scored_at) AS features, arg_max_null(rmsle, scored_at) AS rmsle
  FROM candidate_scores GROUP BY run_id, location, candidate_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location ORDER BY rmsle, candidate_id) AS rn
  FROM cur WHERE run_id = 62 AND rmsle IS NOT NULL
),
units AS (SELECT DISTINCT location FROM case_reports)
SELECT u.location, coalesce(r.features, ['month', 'weekday', 'day']) AS features,
  CASE WHEN r.features IS NOT NULL THEN 'saved' ELSE 'default' END AS source
FROM units u LEFT JOIN (SELECT * FROM ranked WHERE rn = 1) r USING (location)
