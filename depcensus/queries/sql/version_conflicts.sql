WITH RECURSIVE demands AS (
  SELECT src_key AS requirer, dst_key AS library, triple AS lowest,
    CASE
      WHEN version LIKE '%^%' AND triple[1] > 0 THEN [triple[1] + 1, 0, 0]
      WHEN version LIKE '%~%' OR (version LIKE '%^%' AND triple[2] > 0)
        THEN [triple[1], triple[2] + 1, 0]
      ELSE [triple[1], triple[2], triple[3] + 1]
    END AS beyond
  FROM current_edges JOIN plain_versions USING (version)
  WHERE src_key <> dst_key
), trees AS (
  SELECT src_key AS package, dst_key AS requirer FROM reachable_pairs
  UNION SELECT src_key, src_key FROM dependency_links
), asked AS (
  SELECT * FROM trees JOIN demands USING (requirer) WHERE library <> package
), installed AS (
  -- Each version taken lies just below the earliest end among the ranges not yet served.
  SELECT package, library, min(beyond) AS served FROM asked GROUP BY ALL
  UNION ALL
  SELECT package, library, min(beyond) FROM installed JOIN asked USING (package, library)
  WHERE lowest >= served
  GROUP BY ALL
), needs AS (
  SELECT package, library, count(*)::INT AS versions_needed FROM installed GROUP BY ALL
)
SELECT package, library, count(DISTINCT requirer) AS requirers, versions_needed,
  src_key IS NOT NULL AS direct
FROM asked
JOIN needs USING (package, library)
LEFT JOIN dependency_links ON src_key = package AND dst_key = library
WHERE versions_needed > 1
GROUP BY ALL
