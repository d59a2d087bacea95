-- Count and age shares truncated toward zero, missing as 0.
SELECT location, file_id,
  CASE WHEN new_cases IS NULL OR isnan(new_cases) THEN 0 ELSE CAST(trunc(new_cases) AS BIGINT) END AS new_cases,
  CASE WHEN aged_65_older IS NULL OR isnan(aged_65_older) THEN 0 ELSE CAST(trunc(aged_65_older) AS BIGINT) END AS aged_65_older,
  CASE WHEN aged_70_older IS NULL OR isnan(aged_70_older) THEN 0 ELSE CAST(trunc(aged_70_older) AS BIGINT) END AS aged_70_older
FROM case_reports
