-- Changes of each unit's winning feature list between consecutive searched runs.
WITH cur AS (
  SELECT run_id, location, candidate_id,
    arg_max_null(features, scored_at) AS features, arg_max_null(rmsle, scored_at) AS rmsle
  FROM candidate_scores GROUP BY run_id, location, candidate_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, location ORDER BY rmsle, candidate_id) AS rn
  FROM cur WHERE rmsle IS NOT NULL
),
units AS (SELECT DISTINCT run_id, location FROM cur),
best AS (SELECT * FROM ranked WHERE rn = 1),
m AS (SELECT *, lag(features) OVER (PARTITION BY location ORDER BY run_id) AS prev FROM best)
SELECT location, count(*) AS runs,
  CAST(count(*) FILTER (WHERE prev IS NOT NULL AND prev <> features) AS BIGINT) AS changes,
  arg_max_null(features, run_id) AS last_features
FROM m GROUP BY location
