WITH mutual AS (
  SELECT src_key, dst_key FROM reachable_pairs
  INTERSECT
  SELECT dst_key, src_key FROM reachable_pairs
)
SELECT src_key AS node_key, least(src_key, min(dst_key)) AS cycle_group,
  count(*) + 1 AS group_size, count(edge_count) AS links_inside
FROM mutual LEFT JOIN dependency_links USING (src_key, dst_key)
GROUP BY src_key
