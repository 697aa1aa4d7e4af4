WITH marked AS (
  SELECT lower(repo) AS repo_key, event_id, created_at,
    created_at > lag(created_at) OVER (PARTITION BY lower(repo) ORDER BY created_at)
      + INTERVAL 30 MINUTE AS after_pause
  FROM archive_lines
  WHERE event_type = 'PushEvent' AND repo IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY repo_key ORDER BY created_at) AS burst_no
  FROM marked
)
SELECT repo_key, min(created_at) AS first_at, max(created_at) AS last_at,
  count(DISTINCT event_id) AS pushes
FROM numbered
GROUP BY repo_key, burst_no
