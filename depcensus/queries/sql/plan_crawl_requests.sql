WITH requests AS (
  SELECT source, split_part(trim(repo, ' '), '/', 1) AS owner,
    split_part(trim(repo, ' '), '/', 2) AS repo_name, count(*) AS listed
  FROM crawl_requests
  GROUP BY ALL
)
SELECT source, owner, repo_name, source || ':' || owner || '/' || repo_name AS label, listed, etag,
  lower(owner || '/' || repo_name) AS watch_key
FROM requests LEFT JOIN repo_metadata ON repo = owner || '/' || repo_name
WHERE source IS NOT NULL AND owner <> '' AND repo_name <> ''
