-- Late, restated days and the largest restatement per unit.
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
lines AS (SELECT location, date, loaded_at, file_id,
            CAST(trunc(coalesce(new_cases, 0)) AS BIGINT) AS count FROM typed WHERE date IS NOT NULL),
d AS (
  SELECT location, date, min(loaded_at) AS first_loaded, count(DISTINCT count) AS counts,
    arg_min_null(count, (loaded_at, file_id, count)) AS first_count,
    arg_max_null(count, (loaded_at, file_id, count)) AS last_count
  FROM lines GROUP BY location, date
)
SELECT location, count(*) AS days,
  count(*) FILTER (WHERE CAST(timezone('UTC', first_loaded) AS DATE) > date + 1) AS late_days,
  count(*) FILTER (WHERE counts > 1) AS restated_days,
  coalesce(max(abs(last_count - first_count)), 0) AS max_abs_change
FROM d GROUP BY location
