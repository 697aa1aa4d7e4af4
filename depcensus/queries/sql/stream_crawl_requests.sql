SELECT source, watch_key, filed_hour AS hour_start, source || ':' || watch_key AS label,
  count(DISTINCT event_id) AS pushes
FROM archive_lines JOIN plan_crawl_requests ON lower(repo) = watch_key
WHERE event_type = 'PushEvent'
GROUP BY source, watch_key, filed_hour
