SELECT repo, file_name,
  CASE WHEN well_named THEN split_part(file_name, '_', 2)::BIGINT // 1000 END AS commit_time,
  CASE WHEN well_named THEN split_part(split_part(file_name, '_', 3), '.', 1) END AS commit_id,
  CASE
    WHEN NOT well_named THEN 'bad_name'
    WHEN body = '' THEN 'empty'
    WHEN body = '"{}"' THEN 'deleted'
    WHEN digits IS NULL THEN 'bad_envelope'
    WHEN content IS NULL THEN 'bad_base64'
    WHEN manifest IS NULL THEN 'bad_json'
    WHEN NOT regexp_matches(json_extract(manifest, '$.dependencies'), '^(\{|null$|\[\]$)')
      OR NOT regexp_matches(json_extract(manifest, '$.devDependencies'), '^(\{|null$|\[\]$)')
      THEN 'bad_shape'
    ELSE 'ok'
  END AS status,
  coalesce(
    CASE WHEN json_type(envelope, '$.url') = 'VARCHAR' THEN json_extract_string(envelope, '$.url') END,
    'failed-to-parse-url') AS url
FROM unwrapped_snapshots
