-- Error x 100 with four decimals and comma-joined feature names.
WITH cur AS (
  SELECT run_id, location, candidate_id,
    arg_max_null(features, scored_at) AS features, arg_max_null(rmsle, scored_at) AS rmsle
  FROM candidate_scores GROUP BY run_id, location, candidate_id
)
SELECT run_id, location, candidate_id,
  CASE WHEN rmsle IS NOT NULL THEN printf('%.4f', round(rmsle * 100, 4)) END AS error_text,
  array_to_string(features, ',') AS features_text
FROM cur
