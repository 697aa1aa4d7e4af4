WITH counts AS (
  SELECT dst_key AS library, coalesce(trim(version, ' '), '') AS version, count(*) AS edge_count
  FROM current_edges
  GROUP BY ALL
)
SELECT *, edge_count / sum(edge_count) OVER (PARTITION BY library) AS share,
  (row_number() OVER (PARTITION BY library ORDER BY edge_count DESC, version))::INT AS place
FROM counts
