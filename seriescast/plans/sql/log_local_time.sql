-- Event time as Sao Paulo wall-clock text and local day.
SELECT event_id, min(created) AS created_utc,
  strftime(timezone('America/Sao_Paulo', min(created)), '%Y-%m-%d %H:%M:%S,%g') AS local_text,
  CAST(timezone('America/Sao_Paulo', min(created)) AS DATE) AS local_day
FROM log_events GROUP BY event_id
