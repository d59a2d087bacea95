-- Chosen usable fetch per run date, rejected fetches and the chosen file's lines.
WITH f AS (
  SELECT *, (http_status IS NULL OR http_status = 200) AND NOT starts_with(lower(coalesce(content_type, '')), 'text/html') AS ok
  FROM source_files
),
pick AS (
  SELECT run_date, arg_min_null(file_id, (fetched_at, file_id)) FILTER (WHERE ok) AS file_id,
    arg_min_null(path, (fetched_at, file_id)) FILTER (WHERE ok) AS path,
    CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS rejected
  FROM f GROUP BY run_date
),
lines AS (SELECT file_id, count(*) AS n FROM case_reports GROUP BY file_id)
SELECT p.run_date, p.file_id, p.path, p.rejected, CAST(coalesce(l.n, 0) AS BIGINT) AS n_lines
FROM pick p LEFT JOIN lines l USING (file_id)
