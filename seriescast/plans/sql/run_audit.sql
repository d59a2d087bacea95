-- Landed file, forecast completeness and errors of the day for every requested run.
WITH files AS (
  SELECT run_date, arg_min(file_id, (fetched_at, file_id)) AS file_id FROM source_files
  WHERE (http_status IS NULL OR http_status = 200) AND NOT starts_with(lower(coalesce(content_type, '')), 'text/html')
  GROUP BY run_date
),
rows AS (
  SELECT h.*, r.days, h.written_at = max(h.written_at) OVER (PARTITION BY h.run_id, h.location) AS last
  FROM forecast_history h JOIN (SELECT DISTINCT run_id, days FROM run_settings) r
    ON r.run_id = h.run_id AND r.days = h.horizon
),
units AS (
  SELECT run_id, days, location,
    count(DISTINCT step) FILTER (WHERE forecast IS NOT NULL AND NOT isnan(forecast) AND step BETWEEN 1 AND days) AS steps
  FROM rows WHERE last GROUP BY run_id, days, location
),
forecasts AS (
  SELECT run_id, days, count(*) AS units, count(*) FILTER (WHERE steps = days) AS complete_units
  FROM units GROUP BY run_id, days
),
events AS (
  SELECT arg_min((levelno, created), (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name,
    levelno, levelname, message, exc_text, created)) AS e
  FROM log_events GROUP BY event_id
),
errors AS (
  SELECT CAST(timezone('UTC', e[2]) AS DATE) AS as_of, count(*) AS errors FROM events WHERE e[1] >= 40 GROUP BY 1
)
SELECT s.run_id, s.as_of, f.file_id, coalesce(u.units, 0) AS units, coalesce(u.complete_units, 0) AS complete_units,
  coalesce(e.errors, 0) AS errors
FROM run_settings s LEFT JOIN files f ON f.run_date = s.as_of
LEFT JOIN forecasts u ON u.run_id = s.run_id AND u.days = s.days
LEFT JOIN errors e ON e.as_of = s.as_of
