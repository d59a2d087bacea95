-- Each run date's snapshot compared with the one of the day before.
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
days AS (SELECT CAST(unnest(generate_series(DATE '2021-04-30', DATE '2021-07-01', INTERVAL 1 DAY)) AS DATE) AS as_of),
snap AS (
  SELECT as_of, location, date,
    arg_max(iso_code, (loaded_at, file_id, coalesce(new_cases, '-inf'::DOUBLE), iso_code)) AS iso_code,
    CAST(trunc(coalesce(arg_max_null(new_cases, (loaded_at, file_id, coalesce(new_cases, '-inf'::DOUBLE), iso_code)), 0)) AS BIGINT) AS count
  FROM typed JOIN days ON loaded_at < timezone('UTC', CAST(as_of + 1 AS TIMESTAMP))
  WHERE date IS NOT NULL GROUP BY as_of, location, date
)
SELECT a.as_of, a.location, a.date, b.iso_code AS old_iso_code, a.iso_code, b.count AS old_count, a.count
FROM snap a LEFT JOIN snap b ON b.as_of = a.as_of - 1 AND b.location = a.location AND b.date = a.date
WHERE a.as_of > DATE '2021-04-30'
  AND (b.location IS NULL OR a.count <> b.count OR a.iso_code IS DISTINCT FROM b.iso_code)
