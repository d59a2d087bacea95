-- Five best scored candidates per run and unit.
WITH cur AS (
  SELECT run_id, location, candidate_id,
    arg_max_null(features, scored_at) AS features, arg_max_null(rmsle, scored_at) AS rmsle
  FROM candidate_scores GROUP BY run_id, location, candidate_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY run_id, location ORDER BY rmsle, candidate_id) AS INT) AS rank
  FROM cur WHERE rmsle IS NOT NULL
)
SELECT run_id, location, rank, candidate_id, features, rmsle FROM ranked WHERE rank <= 5
