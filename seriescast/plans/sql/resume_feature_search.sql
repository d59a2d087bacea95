-- Unordered feature subsets not yet scored per run and unit.
WITH candidates(candidate_id, features) AS (VALUES
  (0, ['month']),
  (1, ['day']),
  (2, ['weekday']),
  (3, ['current']),
  (4, ['diff']),
  (5, ['rolling_mean']),
  (6, ['month', 'day']),
  (7, ['month', 'weekday']),
  (8, ['month', 'current']),
  (9, ['month', 'diff']),
  (10, ['month', 'rolling_mean']),
  (11, ['day', 'weekday']),
  (12, ['day', 'current']),
  (13, ['day', 'diff']),
  (14, ['day', 'rolling_mean']),
  (15, ['weekday', 'current']),
  (16, ['weekday', 'diff']),
  (17, ['weekday', 'rolling_mean']),
  (18, ['current', 'diff']),
  (19, ['current', 'rolling_mean']),
  (20, ['diff', 'rolling_mean']),
  (21, ['month', 'day', 'weekday']),
  (22, ['month', 'day', 'current']),
  (23, ['month', 'day', 'diff']),
  (24, ['month', 'day', 'rolling_mean']),
  (25, ['month', 'weekday', 'current']),
  (26, ['month', 'weekday', 'diff']),
  (27, ['month', 'weekday', 'rolling_mean']),
  (28, ['month', 'current', 'diff']),
  (29, ['month', 'current', 'rolling_mean']),
  (30, ['month', 'diff', 'rolling_mean']),
  (31, ['day', 'weekday', 'current']),
  (32, ['day', 'weekday', 'diff']),
  (33, ['day', 'weekday', 'rolling_mean']),
  (34, ['day', 'current', 'diff']),
  (35, ['day', 'current', 'rolling_mean']),
  (36, ['day', 'diff', 'rolling_mean']),
  (37, ['weekday', 'current', 'diff']),
  (38, ['weekday', 'current', 'rolling_mean']),
  (39, ['weekday', 'diff', 'rolling_mean']),
  (40, ['current', 'diff', 'rolling_mean']),
  (41, ['month', 'day', 'weekday', 'current']),
  (42, ['month', 'day', 'weekday', 'diff']),
  (43, ['month', 'day', 'weekday', 'rolling_mean']),
  (44, ['month', 'day', 'current', 'diff']),
  (45, ['month', 'day', 'current', 'rolling_mean']),
  (46, ['month', 'day', 'diff', 'rolling_mean']),
  (47, ['month', 'weekday', 'current', 'diff']),
  (48, ['month', 'weekday', 'current', 'rolling_mean']),
  (49, ['month', 'weekday', 'diff', 'rolling_mean']),
  (50, ['month', 'current', 'diff', 'rolling_mean']),
  (51, ['day', 'weekday', 'current', 'diff']),
  (52, ['day', 'weekday', 'current', 'rolling_mean']),
  (53, ['day', 'weekday', 'diff', 'rolling_mean']),
  (54, ['day', 'current', 'diff', 'rolling_mean']),
  (55, ['weekday', 'current', 'diff', 'rolling_mean']),
  (56, ['month', 'day', 'weekday', 'current', 'diff']),
  (57, ['month', 'day', 'weekday', 'current', 'rolling_mean']),
  (58, ['month', 'day', 'weekday', 'diff', 'rolling_mean']),
  (59, ['month', 'day', 'current', 'diff', 'rolling_mean']),
  (60, ['month', 'weekday', 'current', 'diff', 'rolling_mean']),
  (61, ['day', 'weekday', 'current', 'diff', 'rolling_mean']),
  (62, ['month', 'day', 'weekday', 'current', 'diff', 'rolling_mean'])
),
units AS (SELECT DISTINCT run_id, location FROM candidate_scores),
done AS (SELECT DISTINCT run_id, location, candidate_id FROM candidate_scores)
SELECT u.run_id, u.location, CAST(c.candidate_id AS BIGINT) AS candidate_id, c.features
FROM units u, candidates c
WHERE NOT EXISTS (SELECT 1 FROM done d WHERE d.run_id = u.run_id AND d.location = u.location
                  AND d.candidate_id = c.candidate_id)
