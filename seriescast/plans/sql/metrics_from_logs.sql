-- Figures in log messages per UTC day: count, lowest, mean and highest.
WITH ev AS (
  SELECT event_id, arg_min_null(tag, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS tag, arg_min_null(host, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS host,
    arg_min_null(module, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS module, arg_min_null(func_name, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS func_name,
    arg_min_null(levelno, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelno, arg_min_null(levelname, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelname,
    arg_min_null(message, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS message, arg_min_null(exc_text, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS exc_text,
    arg_min_null(created, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS created, min(received_at) AS received_at, count(*) AS copies
  FROM log_events GROUP BY event_id
),
forms(metric, form, divisor) AS (VALUES
  ('candidate_error', 'scored candidate [0-9]+ error=([0-9]+(?:\.[0-9]+)?)', 1),
  ('baseline_error', 'baseline over [0-9]+ rows, error x100 = ([0-9]+(?:\.[0-9]+)?)', 100),
  ('fit_seconds', 'fit forest with [0-9]+ trees in ([0-9]+(?:\.[0-9]+)?) s', 1),
  ('fetch_seconds', 'fetched snapshot in ([0-9]+) ms, [0-9]+(?:\.[0-9]+)? MB', 1000),
  ('rows_written', 'wrote ([0-9]+) rows to results', 1)
),
vals AS (
  SELECT CAST(timezone('UTC', created) AS DATE) AS day, metric,
    CAST(regexp_extract(message, form, 1) AS DOUBLE) / divisor AS value
  FROM ev JOIN forms ON regexp_full_match(message, form) WHERE levelno >= 20
)
SELECT day, metric, count(*) AS n, min(value) AS lowest, avg(value) AS mean, max(value) AS highest
FROM vals GROUP BY day, metric
