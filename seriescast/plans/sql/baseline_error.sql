-- RMSLE of the previous day's level over validation days.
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
daily AS (SELECT date, CAST(sum(count) AS BIGINT) AS y FROM cur GROUP BY date),
split AS (
  SELECT date, y,
    CASE WHEN date > DATE '2021-04-09' AND date < DATE '2021-06-09' THEN 'train'
         WHEN date >= DATE '2021-06-09' AND date <= DATE '2021-06-30' THEN 'valid' END AS split
  FROM daily WHERE y >= 0
),
s AS (SELECT * FROM split WHERE split IS NOT NULL),
b AS (SELECT *, lag(y) OVER (PARTITION BY split ORDER BY date) AS baseline FROM s)
SELECT count(*) AS n, sqrt(avg(pow(ln(1 + y) - ln(1 + baseline), 2))) AS rmsle,
  sqrt(avg(pow(ln(1 + y) - ln(1 + baseline), 2))) * 100 AS rmsle_x100
FROM b WHERE split = 'valid' AND baseline IS NOT NULL
