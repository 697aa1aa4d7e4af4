-- Every two different nodes that a path of links joins, in its direction.
WITH RECURSIVE paths AS (
  SELECT src_key, dst_key FROM dependency_links
  UNION
  SELECT paths.src_key, link.dst_key FROM paths JOIN dependency_links link ON link.src_key = paths.dst_key
)
SELECT * FROM paths WHERE src_key <> dst_key
