WITH counts AS (
  SELECT dst_key AS node_key, usage_date, count(*) AS edge_count
  FROM graph_edges
  JOIN report_days ON valid_from <= midnight AND (valid_to IS NULL OR midnight < valid_to)
  GROUP BY ALL
)
SELECT label AS package_id, usage_date, coalesce(edge_count, 0)::INT AS usage_count
FROM package_vertices JOIN report_days ON label <> 'null' LEFT JOIN counts USING (node_key, usage_date)
