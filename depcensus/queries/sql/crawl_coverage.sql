WITH landed AS (
  SELECT repo, count(*) AS landed_files, count(*) FILTER (status = 'ok') AS usable_files,
    count(*) FILTER (status = 'deleted') AS deleted_files
  FROM validate_snapshots
  WHERE status <> 'bad_name'
  GROUP BY repo
), waiting AS (
  SELECT repo, count(*) AS pending_files FROM pending_commits GROUP BY repo
), counts AS (
  SELECT repo, coalesce(usable_files, 0) AS usable, coalesce(deleted_files, 0) AS deleted,
    coalesce(landed_files, 0) - usable - deleted AS broken, coalesce(pending_files, 0) AS pending
  FROM landed FULL JOIN waiting USING (repo)
)
SELECT *, (usable + deleted) / (usable + deleted + broken + pending) AS coverage FROM counts
