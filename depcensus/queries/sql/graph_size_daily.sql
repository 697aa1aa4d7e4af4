SELECT usage_date,
  (SELECT count(*) FROM package_vertices) AS vertex_count,
  (SELECT count(*) FROM graph_edges) AS edge_count,
  count(src_key) AS valid_edges,
  count(DISTINCT src_key) AS using_vertices,
  count(DISTINCT dst_key) AS used_vertices
FROM report_days
LEFT JOIN graph_edges ON valid_from <= midnight AND (valid_to IS NULL OR midnight < valid_to)
GROUP BY usage_date
