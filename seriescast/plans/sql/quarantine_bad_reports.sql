-- Lines whose day cannot be read, with the reason.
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
raw AS (SELECT location, date AS raw_date, file_id, loaded_at,
          regexp_replace(date, '^\s+|\s+$', '', 'g') AS t FROM case_reports)
SELECT r.location, r.raw_date AS date, r.file_id, r.loaded_at,
  CASE WHEN r.raw_date IS NULL OR r.t = '' THEN 'missing_date' ELSE 'bad_date' END AS reason
FROM raw r
WHERE NOT (
  (regexp_full_match(r.t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(r.t, '%Y-%m-%d') IS NOT NULL)
  OR (regexp_full_match(r.t, '[0-9]{4}/[0-9]{2}/[0-9]{2}') AND try_strptime(r.t, '%Y/%m/%d') IS NOT NULL)
  OR (regexp_full_match(r.t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_strptime(r.t, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)
) OR r.raw_date IS NULL
