WITH declared AS (
  SELECT repo, file_name, list({'name': dependency, 'version': version} ORDER BY dependency) AS listed
  FROM declared_dependencies
  WHERE effective
  GROUP BY ALL
)
SELECT repo, file_name, commit_time, commit_id, landed_at, package AS manifest_name,
  coalesce(listed, []) AS dependencies
FROM numbered_snapshots
JOIN snapshot_files USING (repo, file_name)
LEFT JOIN declared USING (repo, file_name)
WHERE status = 'ok'
