SELECT hour_start, event_type, count(*) AS event_count,
  count(*) FILTER (first_filed > hour_start) AS late_count
FROM (
  SELECT date_trunc('hour', created_at) AS hour_start, coalesce(event_type, 'unknown') AS event_type,
    event_id, min(filed_hour) AS first_filed
  FROM archive_lines
  WHERE created_at IS NOT NULL
  GROUP BY ALL
)
GROUP BY hour_start, event_type
