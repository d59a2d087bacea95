-- Report lines with the day parsed and NaN counts as NULL.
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
)
SELECT iso_code, continent, location, date, new_cases,
  CASE WHEN isnan(aged_65_older) THEN NULL ELSE aged_65_older END AS aged_65_older,
  CASE WHEN isnan(aged_70_older) THEN NULL ELSE aged_70_older END AS aged_70_older,
  tests_units, file_id, loaded_at
FROM typed
