WITH code_units AS (
  SELECT node_key, flatten([
    CASE WHEN unicode(c) < 65536 THEN [unicode(c)]
      ELSE [55296 + (unicode(c) - 65536) // 1024, 56320 + unicode(c) % 1024] END
    FOR c IN string_split(node_key, '') IF c <> ''])::BIGINT[] AS units
  FROM package_vertices
), hashed AS (
  SELECT node_key, list_reduce(list_prepend(0, units), lambda h, c: (31 * h + c) % 4294967296) AS h
  FROM code_units
)
SELECT node_key, CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS hash_id,
  count(*) OVER (PARTITION BY h) AS shared_by
FROM hashed
