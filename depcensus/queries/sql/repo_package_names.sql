WITH totals AS (
  SELECT repo, count(*) AS snapshots, count(*) FILTER (usable) AS usable_pairs,
    greatest(min(snapshot_no) FILTER (usable) - 1, 0) AS snapshot_no
  FROM numbered_snapshots
  GROUP BY repo
)
SELECT repo, package, source, commit_time AS named_at, commit_id, snapshots, usable_pairs
FROM totals JOIN numbered_snapshots USING (repo, snapshot_no)
WHERE usable_pairs > 0
