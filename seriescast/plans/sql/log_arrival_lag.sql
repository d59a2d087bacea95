-- Arrival lag per host and UTC day.
WITH ev AS (
  SELECT event_id, arg_min_null(tag, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS tag, arg_min_null(host, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS host,
    arg_min_null(module, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS module, arg_min_null(func_name, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS func_name,
    arg_min_null(levelno, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelno, arg_min_null(levelname, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS levelname,
    arg_min_null(message, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS message, arg_min_null(exc_text, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS exc_text,
    arg_min_null(created, (received_at, exc_text IS NULL, message IS NULL, tag, host, module, func_name, levelno, levelname, message, exc_text, created)) AS created, min(received_at) AS received_at, count(*) AS copies
  FROM log_events GROUP BY event_id
),
l AS (SELECT host, CAST(timezone('UTC', created) AS DATE) AS day,
        (epoch_us(received_at) - epoch_us(created)) / 1000000.0 AS lag_s FROM ev)
SELECT host, day, count(*) AS events, max(lag_s) AS max_lag_s,
  CAST(count(*) FILTER (WHERE lag_s > 3600) AS BIGINT) AS late_events
FROM l GROUP BY host, day
