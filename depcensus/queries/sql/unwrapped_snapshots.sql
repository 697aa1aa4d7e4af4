-- Every layer of a snapshot file, each null if the layer around it is broken.
WITH envelopes AS (
  SELECT *,
    regexp_full_match(file_name, 'package_[0-9]{1,13}_[A-Za-z0-9]+\.json') AS well_named,
    CASE WHEN json_valid(body) THEN body END AS envelope
  FROM snapshot_files
), encoded AS (
  SELECT *,
    CASE WHEN json_type(envelope, '$.content') = 'VARCHAR'
      THEN regexp_replace(json_extract_string(envelope, '$.content'), '\s', '', 'g') END AS digits
  FROM envelopes
), decoded AS (
  SELECT *,
    CASE WHEN length(digits) % 4 = 0 AND regexp_full_match(digits, '[A-Za-z0-9+/]*={0,2}')
      THEN from_base64(digits) END AS content,
    try(decode(content)) AS content_text
  FROM encoded
)
SELECT *,
  -- DuckDB would accept a trailing comma.
  CASE WHEN json_valid(content_text) AND regexp_matches(content_text, '^\s*\{')
    AND NOT regexp_matches(regexp_replace(content_text, '"([^"\\]|\\.)*"', '""', 'g'), ',\s*[}\]]')
    THEN content_text END AS manifest
FROM decoded
