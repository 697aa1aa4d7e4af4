SELECT node_key,
  (SELECT count(*) FROM dependency_links WHERE dst_key = node_key) AS direct_dependents,
  (SELECT count(*) FROM reachable_pairs WHERE dst_key = node_key) AS all_dependents,
  (SELECT count(*) FROM dependency_links WHERE src_key = node_key) AS direct_libraries,
  (SELECT count(*) FROM reachable_pairs WHERE src_key = node_key) AS all_libraries
FROM (SELECT DISTINCT unnest([src_key, dst_key]) AS node_key FROM dependency_links)
