WITH blobs AS (
  SELECT repo, file_name, landed_at, status, envelope,
    CASE WHEN status IN ('ok', 'bad_json', 'bad_shape') THEN octet_length(content) END AS blob_bytes,
    sha1(encode('blob ' || blob_bytes) || '\x00'::BLOB || content) AS blob_id
  FROM unwrapped_snapshots JOIN validate_snapshots USING (repo, file_name)
)
SELECT repo, file_name, landed_at, status, blob_id, blob_bytes,
  nullif(count(blob_id) OVER (PARTITION BY blob_id), 0) AS copies,
  CASE WHEN blob_id IS NOT NULL THEN
    json_extract(envelope, '$.sha')::VARCHAR IS NOT DISTINCT FROM '"' || blob_id || '"'
    AND json_extract(envelope, '$.size')::VARCHAR IS NOT DISTINCT FROM blob_bytes::VARCHAR
  END AS intact
FROM blobs
