WITH replayed AS (
  SELECT * FROM dependency_events
  QUALIFY snapshot_no = max(snapshot_no) OVER (PARTITION BY repo, dependency) AND event <> 'removed'
), newest AS (
  SELECT repo, arg_max(file_name, snapshot_no) AS file_name
  FROM numbered_snapshots WHERE status = 'ok' GROUP BY repo
), actual AS (
  SELECT * FROM declared_dependencies JOIN newest USING (repo, file_name) WHERE effective
)
SELECT repo, dependency,
  CASE WHEN replayed.repo IS NULL THEN 'missing' WHEN actual.repo IS NULL THEN 'extra'
    WHEN replayed.version IS DISTINCT FROM actual.version THEN 'version' END AS problem,
  replayed.version AS replayed_version,
  actual.version AS actual_version
FROM replayed FULL JOIN actual USING (repo, dependency)
WHERE problem IS NOT NULL
