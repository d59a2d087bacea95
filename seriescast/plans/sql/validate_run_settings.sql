-- Settings rows a run must refuse, with the first broken rule.
WITH s AS (
  SELECT *, max(created_at) OVER (PARTITION BY as_of) AS last_created FROM run_settings
)
SELECT run_id, as_of, reason FROM (
  SELECT run_id, as_of,
    CASE WHEN days < 1 THEN 'days'
         WHEN "window" < 1 THEN 'window'
         WHEN len(features) < 1 OR len(list_filter(features, lambda f: f IS NULL OR f NOT IN ('month', 'day', 'weekday'))) > 0
           THEN 'features'
         WHEN align IS NULL OR align NOT IN ('run_date', 'last_observation') THEN 'align'
         WHEN tz IS NULL THEN 'tz'
         WHEN last_created > created_at THEN 'duplicate' END AS reason
  FROM s
) WHERE reason IS NOT NULL
