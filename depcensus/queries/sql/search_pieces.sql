-- The trimmed pieces of every distinct search that is not blank.
SELECT search_id, searched_at, (generate_subscripts(pieces, 1) - 1)::INT AS id_no,
  regexp_replace(unnest(pieces), '^[\pZ\t-\r\x{85}]+|[\pZ\t-\r\x{85}]+$', '', 'g') AS id
FROM (
  SELECT DISTINCT search_id, searched_at, string_split(search_text, ',') AS pieces
  FROM search_log
  WHERE regexp_matches(search_text, '[^\pZ\t-\r\x{85}]')
)
