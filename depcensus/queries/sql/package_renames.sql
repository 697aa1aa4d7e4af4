WITH names AS (
  SELECT repo, file_name, commit_time,
    lag(package) OVER (PARTITION BY repo ORDER BY snapshot_no) AS old_name, package AS new_name
  FROM numbered_snapshots
  WHERE status = 'ok'
)
SELECT *, translate(lower(old_name), ' -', '') = translate(lower(new_name), ' -', '') AS same_vertex
FROM names
WHERE old_name <> new_name
