WITH RECURSIVE commits AS (
  SELECT repo, commit_id, count(*) OVER (PARTITION BY commit_id) > 1 AS is_shared
  FROM (SELECT DISTINCT repo, commit_id FROM validate_snapshots WHERE status <> 'bad_name')
), related AS (
  SELECT DISTINCT a.repo, b.repo AS other FROM commits a JOIN commits b USING (commit_id)
), reached AS (
  SELECT * FROM related
  UNION
  SELECT reached.repo, related.other FROM reached JOIN related ON related.repo = reached.other
), families AS (
  SELECT repo, min(other) AS family, count(*) AS family_size FROM reached GROUP BY repo
)
SELECT repo, family, family_size,
  count(*) FILTER (is_shared) AS shared_commits, count(*) FILTER (NOT is_shared) AS own_commits
FROM commits JOIN families USING (repo)
GROUP BY ALL
