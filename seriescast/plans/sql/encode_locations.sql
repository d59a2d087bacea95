-- Codes in ascending code-point order per field, NULL as 'nan'.
WITH l AS (
  SELECT DISTINCT 'iso_code' AS field, coalesce(iso_code, 'nan') AS label FROM case_reports
  UNION SELECT DISTINCT 'continent', coalesce(continent, 'nan') FROM case_reports
)
SELECT field, label, CAST(row_number() OVER (PARTITION BY field ORDER BY label COLLATE "binary") - 1 AS BIGINT) AS code FROM l
