-- Current counts with missing ones taken from the running totals.
WITH typed AS (
  SELECT iso_code, continent, location, file_id, loaded_at, tests_units, aged_65_older, aged_70_older,
    CASE
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(t, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(t, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN CAST(try_strptime(t, '%Y/%m/%d') AS DATE)
      WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(try_strptime(t, '%Y-%m-%dT%H:%M:%S') AS DATE)
    END AS date,
    CASE WHEN isnan(total_cases) THEN NULL ELSE total_cases END AS total_cases,
    CASE WHEN isnan(new_cases) THEN NULL ELSE new_cases END AS new_cases
  FROM (SELECT *, regexp_replace(date, '^\s+|\s+$', '', 'g') AS t FROM case_reports)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location, date
      ORDER BY loaded_at DESC, file_id DESC, new_cases DESC NULLS LAST, iso_code DESC, continent DESC NULLS LAST,
               total_cases DESC NULLS LAST) AS rn
  FROM typed WHERE date IS NOT NULL AND loaded_at < TIMESTAMPTZ '2021-07-02 00:00:00+00'
),
cur AS (
  SELECT location, date, CAST(trunc(new_cases) AS BIGINT) AS reported, CAST(trunc(total_cases) AS BIGINT) AS total
  FROM ranked WHERE rn = 1
),
changes AS (
  SELECT a.location, a.date, a.reported, a.total - b.total AS implied
  FROM cur a LEFT JOIN cur b ON b.location = a.location AND b.date = a.date - 1
)
SELECT location, date, reported, implied, coalesce(reported, implied, 0) AS count,
  reported IS NULL AND implied IS NOT NULL AS repaired, reported - implied AS gap
FROM changes
