-- The fields of the stored metadata files that jobs use, null where unreadable.
SELECT repo,
  CASE WHEN json_type(document, '$.meta.etag') = 'VARCHAR'
    THEN json_extract_string(document, '$.meta.etag') END AS etag,
  CASE WHEN json_type(document, '$.stargazers_count') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(json_extract(document, '$.stargazers_count') AS BIGINT) END AS stars,
  json_extract(document, '$.fork')::VARCHAR = 'true' AS is_fork
FROM (SELECT repo, CASE WHEN json_valid(body) THEN body END AS document FROM repo_files)
