WITH firsts AS (
  SELECT repo, file_name, commit_time, commit_id, manifest_version AS version,
    CASE WHEN regexp_full_match(trim(version, ' '), '[\^~=v]?\d{1,9}\.\d{1,9}\.\d{1,9}')
      THEN regexp_extract_all(version, '\d+')::INT[] END AS triple
  FROM decode_envelopes JOIN validate_snapshots USING (repo, file_name)
  WHERE status = 'ok' AND manifest_version IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY repo, manifest_version ORDER BY commit_time, commit_id, file_name) = 1
), declared AS (
  SELECT repo, file_name, list(dependency) AS names, list(to_json([dependency, version])) AS pairs
  FROM declared_dependencies
  WHERE effective
  GROUP BY ALL
), steps AS (
  SELECT repo, version, commit_time, commit_id, triple,
    row_number() OVER releases AS release_no,
    commit_time - lag(commit_time) OVER releases AS gap_seconds,
    lag(triple) OVER releases AS earlier,
    coalesce(len(names), 0) AS held,
    coalesce(len(lag(names) OVER releases), 0) AS held_before,
    coalesce(len(list_intersect(names, lag(names) OVER releases)), 0) AS kept,
    coalesce(len(list_intersect(pairs, lag(pairs) OVER releases)), 0) AS unchanged
  FROM firsts LEFT JOIN declared USING (repo, file_name)
  WINDOW releases AS (PARTITION BY repo ORDER BY commit_time, commit_id, file_name)
)
SELECT repo, version, release_no, commit_time, commit_id, gap_seconds,
  CASE
    WHEN release_no = 1 THEN 'first'
    WHEN earlier IS NULL OR triple IS NULL THEN 'unclear'
    WHEN triple = earlier THEN 'same'
    WHEN triple < earlier THEN 'downgrade'
    WHEN triple[1] > earlier[1] THEN 'major'
    WHEN triple[2] > earlier[2] THEN 'minor'
    ELSE 'patch'
  END AS kind,
  held - kept AS new_count, kept - unchanged AS updated_count, held_before - kept AS removed_count
FROM steps
