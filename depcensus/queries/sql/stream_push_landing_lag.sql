WITH pushed AS (
  SELECT event_id, lower(repo) AS repo_key, created_at,
    CASE WHEN json_valid(payload) THEN payload END AS details
  FROM archive_lines
  WHERE event_type = 'PushEvent'
)
SELECT event_id, repo, file_name, min(created_at) AS pushed_at,
  (epoch_us(landed_at) - epoch_us(pushed_at)) // 1000000 AS lag_seconds
FROM snapshot_files
JOIN validate_snapshots USING (repo, file_name)
JOIN pushed ON repo_key = lower(repo) AND json_extract_string(details, '$.head') = commit_id
WHERE json_type(details, '$.head') = 'VARCHAR'
  AND landed_at BETWEEN created_at AND created_at + INTERVAL 48 HOUR
GROUP BY event_id, repo, file_name, landed_at
