SELECT (row_number() OVER (ORDER BY count(*) DESC, lower(repo)))::INT AS place,
  lower(repo) AS repo_key, count(*) AS pushes
FROM archive_lines ANTI JOIN plan_crawl_requests ON lower(repo) = watch_key
WHERE event_type = 'PushEvent' AND repo IS NOT NULL
GROUP BY lower(repo)
QUALIFY place <= 50
