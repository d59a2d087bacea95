-- Error events per UTC day, place and last non-blank stack-trace line.
WITH ev AS (
  SELECT event_id, arg_min_null(tag, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS tag, arg_min_null(host, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS host,
    arg_min_null(module, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS module, arg_min_null(func_name, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS func_name,
    arg_min_null(levelno, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelno, arg_min_null(levelname, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelname,
    arg_min_null(message, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS message, arg_min_null(exc_text, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS exc_text,
    arg_min_null(created, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS created, min(received_at) AS received_at, count(*) AS copies
  FROM log_events GROUP BY event_id
),
e AS (
  SELECT CAST(timezone('UTC', created) AS DATE) AS day, module || '.' || func_name AS "where", created,
    list_filter(list_transform(regexp_split_to_array(exc_text, '\r?\n|\r'),
                               lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS lines
  FROM ev WHERE levelno >= 20 AND levelname IN ('ERROR', 'CRITICAL')
)
SELECT day, "where", CASE WHEN len(lines) > 0 THEN lines[-1] END AS error_line,
  count(*) AS n, min(created) AS first_seen, max(created) AS last_seen
FROM e GROUP BY ALL
