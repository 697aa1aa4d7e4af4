WITH kept AS (
  SELECT node_key, label FROM package_vertices WHERE has_document
), marked AS (
  SELECT src_key, dst_key, dst_key IN (SELECT node_key FROM kept) AS inside FROM dependency_links
)
SELECT node_key, label,
  (SELECT count(*) FROM marked WHERE dst_key = node_key) AS in_degree,
  (SELECT count(*) FROM marked WHERE src_key = node_key AND inside) AS out_degree,
  (SELECT count(*) FROM marked WHERE src_key = node_key AND NOT inside) AS outside_libraries
FROM kept
