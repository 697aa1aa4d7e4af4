WITH sections AS (
  SELECT repo, file_name, commit_time, commit_id, manifest,
    unnest(['dependencies', 'devDependencies']) AS section
  FROM unwrapped_snapshots JOIN validate_snapshots USING (repo, file_name)
  WHERE status = 'ok'
), members AS (
  SELECT * EXCLUDE (manifest),
    unnest(json_keys(manifest, '$.' || section)) AS dependency,
    unnest(json_extract_string(json_extract(manifest, '$.' || section), '$.*')) AS version,
    generate_subscripts(json_keys(manifest, '$.' || section), 1) AS member_no
  FROM sections
), last_members AS (
  SELECT * FROM members
  QUALIFY member_no = max(member_no) OVER (PARTITION BY repo, file_name, section, dependency)
)
SELECT repo, file_name, section, dependency, version,
  section = 'dependencies' OR count(*) OVER (PARTITION BY repo, file_name, dependency) = 1
    AS effective,
  commit_time, commit_id
FROM last_members
