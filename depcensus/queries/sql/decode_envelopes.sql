SELECT repo, file_name,
  CASE WHEN json_type(envelope, '$.sha') = 'VARCHAR' THEN json_extract_string(envelope, '$.sha') END
    AS blob_sha,
  CASE WHEN json_type(envelope, '$.size') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(json_extract(envelope, '$.size') AS BIGINT) END AS declared_size,
  CASE WHEN json_type(envelope, '$.meta.etag') = 'VARCHAR'
    THEN json_extract_string(envelope, '$.meta.etag') END AS etag,
  octet_length(content) AS decoded_bytes,
  manifest,
  CASE WHEN json_type(manifest, '$.name') = 'VARCHAR' THEN json_extract_string(manifest, '$.name') END
    AS manifest_name,
  CASE WHEN json_type(manifest, '$.version') = 'VARCHAR'
    THEN json_extract_string(manifest, '$.version') END AS manifest_version,
  list_unique(json_keys(manifest))::INT AS field_count
FROM unwrapped_snapshots JOIN validate_snapshots USING (repo, file_name)
WHERE status IN ('ok', 'bad_shape')
