WITH authors AS (
  SELECT repo, sha AS commit_id, min(nullif(lower(trim(author.email, ' ')), '')) AS email
  FROM commit_listings
  GROUP BY ALL
)
SELECT coalesce(email, 'unknown') AS author_email,
  count(*) FILTER (event = 'new') AS new_count,
  count(*) FILTER (event = 'updated') AS updated_count,
  count(*) FILTER (event = 'removed') AS removed_count,
  count(DISTINCT repo) AS repo_count,
  count(DISTINCT (repo, commit_id)) AS commit_count
FROM dependency_events LEFT JOIN authors USING (repo, commit_id)
GROUP BY ALL
