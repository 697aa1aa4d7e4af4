SELECT file_name, filed_hour::DATE AS archive_date, hour(filed_hour)::INT AS archive_hour,
  count(*) AS line_count, count(DISTINCT event_id) AS event_count,
  count(DISTINCT repo) AS repo_count, count(*) FILTER (created_at < filed_hour) AS late_lines,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM archive_lines
GROUP BY file_name, filed_hour
