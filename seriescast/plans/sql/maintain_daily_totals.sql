-- Daily totals per country on the last run date, and the run date that last changed each.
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
),
totals AS (
  SELECT as_of, iso_code, date, CAST(sum(count) AS BIGINT) AS y, count(*) AS units FROM snap GROUP BY as_of, iso_code, date
),
changed AS (
  SELECT a.iso_code, a.date, max(a.as_of) AS changed_on
  FROM totals a LEFT JOIN totals b ON b.as_of = a.as_of - 1 AND b.iso_code = a.iso_code AND b.date = a.date
  WHERE a.as_of > DATE '2021-04-30' AND (b.y IS NULL OR a.y <> b.y OR a.units <> b.units)
  GROUP BY a.iso_code, a.date
)
SELECT t.iso_code, t.date, t.y, t.units, c.changed_on
FROM totals t LEFT JOIN changed c ON c.iso_code = t.iso_code AND c.date = t.date
WHERE t.as_of = DATE '2021-07-01'
