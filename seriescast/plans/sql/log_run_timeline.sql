-- First and last event, warnings and errors per UTC day and module.
WITH ev AS (
  SELECT event_id, arg_min_null(tag, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS tag, arg_min_null(host, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS host,
    arg_min_null(module, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS module, arg_min_null(func_name, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS func_name,
    arg_min_null(levelno, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelno, arg_min_null(levelname, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelname,
    arg_min_null(message, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS message, arg_min_null(exc_text, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS exc_text,
    arg_min_null(created, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS created, min(received_at) AS received_at, count(*) AS copies
  FROM log_events GROUP BY event_id
)
SELECT CAST(timezone('UTC', created) AS DATE) AS day, module, min(created) AS started, max(created) AS finished,
  CAST(count(*) FILTER (WHERE levelno = 30) AS BIGINT) AS warnings,
  CAST(count(*) FILTER (WHERE levelno >= 40) AS BIGINT) AS errors
FROM ev GROUP BY day, module
