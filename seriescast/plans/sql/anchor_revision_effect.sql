-- Each run date's anchor on the data known then against the final total of the anchor day.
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
run_dates AS (SELECT CAST(d AS DATE) AS as_of FROM range(DATE '2021-05-01', DATE '2021-07-02', INTERVAL 1 DAY) t(d)),
known AS (
  SELECT a.as_of, t.* FROM run_dates a JOIN typed t
    ON t.date IS NOT NULL AND t.loaded_at < CAST(a.as_of + 1 AS TIMESTAMPTZ)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY as_of, location, date
      ORDER BY loaded_at DESC, file_id DESC, new_cases DESC NULLS LAST, iso_code DESC, continent DESC NULLS LAST) AS rn
  FROM known
),
v AS (
  SELECT as_of, date, CAST(sum(CAST(trunc(coalesce(new_cases, 0)) AS BIGINT)) AS BIGINT) AS y
  FROM ranked WHERE rn = 1 GROUP BY as_of, date
),
val AS (
  SELECT as_of, date, y, row_number() OVER (PARTITION BY as_of ORDER BY date) AS k,
    count(*) OVER (PARTITION BY as_of) AS r
  FROM v WHERE y >= 0 AND date >= as_of - 22 AND date < as_of
),
a AS (SELECT as_of, date AS anchor_date, y AS anchor FROM val WHERE k = r - 1 AND k >= 5),
f AS (SELECT date AS anchor_date, y AS final_level FROM v WHERE as_of = DATE '2021-07-01' AND y >= 0)
SELECT a.as_of, a.anchor_date, a.anchor, f.final_level, f.final_level - a.anchor AS revision
FROM a LEFT JOIN f USING (anchor_date)
