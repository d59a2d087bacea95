-- Forecasts scored against current counts of 2021-07-01 per run and unit.
WITH typed AS (
  SELECT iso_code, continent, location, file_id, loaded_at, tests_units, aged_65_older, aged_70_older,
    CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE)
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(try_strptime(t, '%Y-%m-%dT%H:%M:%S') AS DATE)
    END AS date,
    CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases
  FROM (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS t FROM case_reports)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date
      ORDER BY loaded_at DESC, file_id DESC, new_cases DESC NULLS LAST, iso_code DESC, continent DESC NULLS LAST) AS rn
  FROM typed WHERE date IS NOT NULL AND loaded_at < TIMESTAMPTZ '2021-07-02 00:00:00+00'
),
cur AS (
  SELECT location, date, iso_code, continent, CAST(trunc(coalesce(new_cases, 0)) AS BIGINT) AS count,
         file_id, loaded_at
  FROM ranked WHERE rn = 1
),
latest AS (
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
p AS (SELECT f.run_date, f.horizon, f.location, f.forecast, c.count AS actual
      FROM fc f JOIN cur c ON c.location = f.location AND c.date = f.date)
SELECT run_date, horizon, location, count(*) AS n,
  CAST(count(*) FILTER (WHERE isnan(forecast) OR forecast < 0) AS BIGINT) AS n_invalid,
  sqrt(avg(pow(ln(1 + actual) - ln(1 + forecast), 2))
       FILTER (WHERE NOT isnan(forecast) AND forecast >= 0 AND actual >= 0)) AS rmsle,
  avg(forecast - actual) FILTER (WHERE NOT isnan(forecast)) AS mean_error
FROM p GROUP BY run_date, horizon, location
