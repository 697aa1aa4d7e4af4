-- The well-named files of each repository in commit order, with the names they carry.
SELECT repo, file_name, commit_time, commit_id, status,
  row_number() OVER commits - 1 AS snapshot_no,
  lag(file_name) OVER commits AS file_before,
  status = 'ok' AND lag(status, 1, 'ok') OVER commits = 'ok' AS usable,
  coalesce(CASE WHEN json_type(manifest, '$.name') = 'VARCHAR'
    THEN json_extract_string(manifest, '$.name') END, 'unknown') AS package,
  coalesce(CASE WHEN json_type(envelope, '$.source') = 'VARCHAR'
    THEN json_extract_string(envelope, '$.source') END, 'unknown') AS source
FROM unwrapped_snapshots JOIN validate_snapshots USING (repo, file_name)
WHERE status <> 'bad_name'
WINDOW commits AS (PARTITION BY repo ORDER BY commit_time, commit_id, file_name)
