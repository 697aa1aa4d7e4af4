WITH uses AS (
  SELECT src_key, dst_key, count(*) OVER (PARTITION BY src_key) AS size FROM dependency_links
  QUALIFY size >= 8
)
SELECT a.src_key AS key_a, b.src_key AS key_b, count(*) AS shared_libraries,
  count(*) / (a.size + b.size - count(*)) AS jaccard
FROM uses a JOIN uses b ON a.dst_key = b.dst_key AND a.src_key < b.src_key
GROUP BY a.src_key, b.src_key, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
