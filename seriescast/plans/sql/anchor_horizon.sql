-- Country anchors on each of ten forecast dates from 2021-07-01.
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
daily AS (SELECT iso_code, date, CAST(sum(count) AS BIGINT) AS y FROM cur GROUP BY iso_code, date),
split AS (
  SELECT iso_code, date, y,
    CASE WHEN date > DATE '2021-04-09' AND date < DATE '2021-06-09' THEN 'train'
         WHEN date >= DATE '2021-06-09' AND date <= DATE '2021-06-30' THEN 'valid' END AS split
  FROM daily WHERE y >= 0
),
s AS (SELECT * FROM split WHERE split IS NOT NULL),
f AS (
  SELECT iso_code, split, date, CAST(month(date) AS INT) AS month, CAST(day(date) AS INT) AS day,
    CAST(isodow(date) - 1 AS INT) AS weekday, y AS current, y - lag(y) OVER w AS diff,
    CASE WHEN count(y) OVER w5 = 5 THEN avg(y) OVER w5 END AS rolling_mean,
    CAST(lead(y) OVER w - y AS DOUBLE) AS label
  FROM s
  WINDOW w AS (PARTITION BY iso_code, split ORDER BY date),
         w5 AS (PARTITION BY iso_code, split ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
ft AS (SELECT * FROM f WHERE diff IS NOT NULL AND rolling_mean IS NOT NULL AND label IS NOT NULL),
a AS (SELECT iso_code, arg_max_null(current, date) AS anchor FROM ft WHERE split = 'valid' GROUP BY iso_code),
h AS (SELECT CAST(i AS INT) AS step, CAST(DATE '2021-07-01' + CAST(i - 1 AS INT) AS DATE) AS date FROM range(1, 11) t(i))
SELECT a.iso_code, h.step, a.anchor, h.date, CAST(isodow(h.date) - 1 AS INT) AS weekday
FROM a, h
