-- Test-units cells holding any non-digit replaced by '0'.
SELECT location, file_id, tests_units AS raw,
  CASE WHEN tests_units IS NULL OR regexp_matches(tests_units, '[^0-9]') THEN '0' ELSE tests_units END AS cleaned
FROM case_reports
