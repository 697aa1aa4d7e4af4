WITH uses AS (
  SELECT src_key, dst_key, count(*) OVER (PARTITION BY dst_key) AS users FROM dependency_links
), pairs AS (
  SELECT a.dst_key AS library, b.dst_key AS companion, count(*) AS shared_users,
    count(*) / (a.users + b.users - count(*)) AS jaccard,
    count(*) * (SELECT count(DISTINCT src_key) FROM uses) / (a.users * b.users) AS lift
  FROM uses a JOIN uses b ON a.src_key = b.src_key AND a.dst_key <> b.dst_key
  GROUP BY a.dst_key, b.dst_key, a.users, b.users
  HAVING count(*) >= 3
)
SELECT library,
  (row_number() OVER (PARTITION BY library ORDER BY jaccard DESC, companion))::INT AS place,
  companion, shared_users, jaccard, lift
FROM pairs
QUALIFY place <= 10
