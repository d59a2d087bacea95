-- Unbroken stretches of days each unit skipped, from its first day to 2021-06-30.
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
known AS (
  SELECT DISTINCT location, date FROM typed WHERE date IS NOT NULL AND loaded_at < TIMESTAMPTZ '2021-07-02 00:00:00+00'
),
missing AS (
  SELECT location, CAST(d AS DATE) AS date
  FROM (SELECT location, unnest(generate_series(min(date), DATE '2021-06-30', INTERVAL 1 DAY)) AS d FROM known GROUP BY location)
  EXCEPT SELECT location, date FROM known
),
marked AS (
  SELECT location, date, date - CAST(row_number() OVER (PARTITION BY location ORDER BY date) AS INTEGER) AS stretch FROM missing
)
SELECT location, min(date) AS first_missing, max(date) AS last_missing, count(*) AS days,
  max(date) = DATE '2021-06-30' AS still_open
FROM marked GROUP BY location, stretch
