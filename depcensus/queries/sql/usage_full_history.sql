WITH days AS (
  SELECT moment::DATE AS usage_date, epoch(moment)::BIGINT AS midnight
  FROM generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2016-06-30', INTERVAL 1 DAY) span(moment)
), counts AS (
  SELECT dst_key AS node_key, usage_date, count(*) AS edge_count
  FROM graph_edges JOIN days ON valid_from <= midnight AND (valid_to IS NULL OR midnight < valid_to)
  GROUP BY ALL
), daily AS (
  SELECT label AS package_id, usage_date, coalesce(edge_count, 0)::INT AS usage_count,
    usage_date - (row_number() OVER (PARTITION BY label, edge_count ORDER BY usage_date))::INT AS run
  FROM package_vertices JOIN days ON label <> 'null' LEFT JOIN counts USING (node_key, usage_date)
)
SELECT package_id, min(usage_date) AS first_day, max(usage_date) AS last_day, usage_count
FROM daily
GROUP BY package_id, usage_count, run
