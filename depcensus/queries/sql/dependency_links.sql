SELECT src_key, dst_key, src.label AS src_label, dst.label AS dst_label, count(*) AS edge_count
FROM current_edges
JOIN package_vertices src ON src.node_key = src_key
JOIN package_vertices dst ON dst.node_key = dst_key
WHERE src_key <> dst_key
GROUP BY ALL
