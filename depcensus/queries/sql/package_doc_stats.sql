WITH packages AS (
  SELECT name AS package, count(*) AS document_count FROM package_docs GROUP BY name
), sizes AS (
  SELECT package, dependency, sum(coalesce(len(usage), 0)) AS size
  FROM dependency_entries
  WHERE dependency IS NOT NULL
  GROUP BY ALL
)
SELECT package, document_count,
  count(dependency) AS dependency_count,
  count(*) FILTER (size > 0) AS used_count,
  coalesce(sum(size), 0)::BIGINT AS event_count,
  coalesce(max(size), 0)::BIGINT AS max_events,
  first(dependency ORDER BY size DESC, dependency) AS busiest_dependency
FROM packages LEFT JOIN sizes USING (package)
WHERE package IS NOT NULL
GROUP BY ALL
