WITH pairs AS (
  SELECT * FROM numbered_snapshots WHERE usable
), earlier AS (
  SELECT p.repo, p.snapshot_no, p.commit_time, p.commit_id, dependency, version
  FROM pairs p JOIN declared_dependencies d ON d.repo = p.repo AND d.file_name = p.file_before
  WHERE effective
), later AS (
  SELECT p.repo, p.snapshot_no, p.commit_time, p.commit_id, dependency, version
  FROM pairs p JOIN declared_dependencies d ON d.repo = p.repo AND d.file_name = p.file_name
  WHERE effective
)
SELECT repo, snapshot_no, dependency,
  CASE WHEN earlier.repo IS NULL THEN 'new' WHEN later.repo IS NULL THEN 'removed'
    ELSE 'updated' END AS event,
  CASE WHEN later.repo IS NULL THEN earlier.version ELSE later.version END AS version,
  commit_time, commit_id
FROM earlier FULL JOIN later USING (repo, snapshot_no, commit_time, commit_id, dependency)
WHERE earlier.repo IS NULL OR later.repo IS NULL OR earlier.version IS DISTINCT FROM later.version
