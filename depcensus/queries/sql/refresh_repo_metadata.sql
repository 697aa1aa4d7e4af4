WITH candidates AS (
  SELECT * FROM repo_responses
  WHERE meta.status LIKE '200%'
  QUALIFY row_number() OVER (PARTITION BY repo ORDER BY fetched_at DESC, response_id DESC) = 1
), decided AS (
  SELECT *, CASE WHEN landed.repo IS NULL THEN 'inserted'
    WHEN response_id IS NULL OR meta.etag = etag THEN 'kept' ELSE 'updated' END AS action
  FROM repo_metadata landed FULL JOIN candidates USING (repo)
)
SELECT repo, action, if(action = 'kept', etag, meta.etag) AS etag,
  if(action = 'kept', stars, stargazers_count) AS stargazers_count,
  if(action = 'kept', NULL, response_id) AS response_id
FROM decided
