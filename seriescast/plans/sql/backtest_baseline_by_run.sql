-- Naive baseline error per accepted run on the totals known on its run date.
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
s AS (SELECT *, max(created_at) OVER (PARTITION BY as_of) AS last_created FROM run_settings),
runs AS (
  SELECT run_id, as_of, holdout_days FROM s
  WHERE NOT (days < 1 OR "window" < 1 OR len(features) < 1
    OR len(list_filter(features, lambda f: f IS NULL OR f NOT IN ('month', 'day', 'weekday'))) > 0
    OR align IS NULL OR align NOT IN ('run_date', 'last_observation') OR tz IS NULL OR last_created > created_at)
),
known AS (
  SELECT r.run_id, r.as_of, r.holdout_days, t.* FROM runs r JOIN typed t
    ON t.date IS NOT NULL AND t.loaded_at < CAST(r.as_of + 1 AS TIMESTAMPTZ)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id, location, date
      ORDER BY loaded_at DESC, file_id DESC, new_cases DESC NULLS LAST, iso_code DESC, continent DESC NULLS LAST) AS rn
  FROM known
),
daily AS (
  SELECT run_id, as_of, holdout_days, date, sum(CAST(trunc(coalesce(new_cases, 0)) AS BIGINT)) AS y
  FROM ranked WHERE rn = 1 GROUP BY run_id, as_of, holdout_days, date
),
v AS (
  SELECT run_id, y, lag(y) OVER (PARTITION BY run_id ORDER BY date) AS baseline FROM daily
  WHERE y >= 0 AND date >= as_of - holdout_days AND date < as_of
),
sc AS (SELECT run_id, count(*) AS n, sqrt(avg(pow(ln(1 + y) - ln(1 + baseline), 2))) AS rmsle
       FROM v WHERE baseline IS NOT NULL GROUP BY run_id)
SELECT r.run_id, r.as_of, CAST(coalesce(sc.n, 0) AS BIGINT) AS n, sc.rmsle FROM runs r LEFT JOIN sc USING (run_id)
