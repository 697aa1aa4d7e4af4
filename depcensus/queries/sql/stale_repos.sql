WITH crawls AS (
  SELECT lower(repo) AS watch_key, max(landed_at) AS last_landed_at
  FROM (SELECT repo, landed_at FROM snapshot_files UNION ALL SELECT repo, landed_at FROM repo_files)
  GROUP BY ALL
)
SELECT watch_key, last_landed_at, count(DISTINCT event_id) AS pushes,
  min(created_at) AS first_push_at, max(created_at) AS last_push_at
FROM (SELECT DISTINCT watch_key FROM plan_crawl_requests)
LEFT JOIN crawls USING (watch_key)
JOIN archive_lines ON lower(repo) = watch_key
WHERE event_type = 'PushEvent' AND created_at > coalesce(last_landed_at, '-infinity')
GROUP BY ALL
