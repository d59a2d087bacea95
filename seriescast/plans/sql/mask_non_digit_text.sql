-- Test-units text with every non-digit character as '0'.
SELECT location, file_id, tests_units AS raw,
  regexp_replace(coalesce(tests_units, '0'), '[^0-9]', '0', 'g') AS masked
FROM case_reports
