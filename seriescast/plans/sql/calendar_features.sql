-- Calendar of every day of the daily series (Monday = 0).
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
)
SELECT date, CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day,
  CAST(isodow(date) - 1 AS INT) AS weekday, strftime(date, '%Y-%m-%d') AS iso_text
FROM (SELECT DISTINCT date FROM cur)
