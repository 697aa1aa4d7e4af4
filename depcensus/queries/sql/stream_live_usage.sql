WITH newest AS (
  SELECT repo, arg_max(file_name, snapshot_no) AS file_name
  FROM numbered_snapshots
  WHERE status IN ('ok', 'deleted')
  GROUP BY repo
)
SELECT translate(lower(dependency), ' -', '') AS library, count(DISTINCT repo) AS repo_count
FROM newest JOIN declared_dependencies USING (repo, file_name)
GROUP BY ALL
