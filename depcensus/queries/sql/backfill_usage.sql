WITH start AS (
  SELECT coalesce(min(usage_date), DATE '2016-06-30') AS start_day FROM stored_usage
), days AS (
  SELECT start_day - back::INT AS usage_date, epoch(usage_date)::BIGINT AS midnight
  FROM (SELECT start_day, unnest(range(30)) AS back FROM start)
), counts AS (
  SELECT dst_key AS node_key, usage_date, count(*) AS edge_count
  FROM graph_edges JOIN days ON valid_from <= midnight AND (valid_to IS NULL OR midnight < valid_to)
  GROUP BY ALL
)
SELECT label AS package_id, usage_date, coalesce(edge_count, 0)::INT AS usage_count
FROM package_vertices JOIN days ON label <> 'null' LEFT JOIN counts USING (node_key, usage_date)
UNION ALL
SELECT package_id, usage_date, usage_count FROM stored_usage JOIN start ON usage_date > start_day
