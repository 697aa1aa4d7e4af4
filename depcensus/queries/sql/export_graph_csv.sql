SELECT 'packages' AS csv_set, node_key AS field_1, 'package' AS field_2, label AS field_3
FROM package_vertices
UNION ALL
SELECT 'dependencies', src_key, dst_key, 'dep' FROM graph_edges
