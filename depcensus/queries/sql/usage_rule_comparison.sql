WITH by_pairs AS (
  SELECT translate(lower(dependency), ' -', '') AS node_key, count(*) AS ranges
  FROM dependency_ranges_pairwise
  WHERE valid_from <= epoch(DATE '2016-06-30')
    AND (valid_to IS NULL OR epoch(DATE '2016-06-30') < valid_to)
  GROUP BY ALL
)
SELECT label AS package_id, coalesce(ranges, 0) AS pairwise_count,
  count(src_key) AS interval_count, count(DISTINCT src_key) AS dependents,
  pairwise_count - interval_count AS difference
FROM package_vertices LEFT JOIN by_pairs USING (node_key) LEFT JOIN current_edges ON dst_key = node_key
WHERE label <> 'null'
GROUP BY label, ranges
