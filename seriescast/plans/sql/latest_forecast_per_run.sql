-- Latest write per run date, horizon and unit.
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
)
SELECT * FROM fc
