-- Change of a unit's forecast for a date since the previous run (horizon 10).
WITH latest AS (
  SELECT * FROM (
    SELECT *, max(written_at) OVER (PARTITION BY run_date, horizon, location) AS last_written
    FROM forecast_history
  ) WHERE written_at = last_written
),
fc AS (
  SELECT run_date, horizon, location, step,
    arg_max_null(date, (date, forecast)) AS date, arg_max_null(forecast, (date, forecast)) AS forecast, max(written_at) AS written_at
  FROM latest GROUP BY run_date, horizon, location, step
),
d AS (
  SELECT location, date, run_date,
    lag(run_date) OVER (PARTITION BY location, date ORDER BY run_date) AS previous_run_date,
    forecast - lag(forecast) OVER (PARTITION BY location, date ORDER BY run_date) AS change
  FROM fc WHERE horizon = 10 AND NOT isnan(forecast)
)
SELECT * FROM d WHERE previous_run_date IS NOT NULL
