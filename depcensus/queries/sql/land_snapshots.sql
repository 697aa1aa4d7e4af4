WITH answers AS (
  SELECT * FROM content_responses
  WHERE http_status IN (200, 404)
  QUALIFY row_number() OVER (PARTITION BY repo, sha ORDER BY fetched_at, response_id) = 1
), landed AS (
  SELECT repo, file_name, if(http_status = 200, 'fetched', 'deleted') AS outcome, response_id,
    if(http_status = 200, coalesce(body, ''), '"{}"') AS body
  FROM pending_commits JOIN answers USING (repo, sha)
  UNION ALL
  SELECT repo, file_name, 'kept', NULL, body FROM snapshot_files
)
SELECT * EXCLUDE (body), strlen(body) AS body_bytes, sha256(body) AS body_sha256 FROM landed
