SELECT translate(lower(name), ' -', '') AS node_key, min(name) AS label,
  count(DISTINCT name) AS spellings, bool_or(is_document) AS has_document
FROM (
  SELECT name, true AS is_document FROM package_docs
  UNION ALL
  SELECT dependency, false FROM dependency_entries
)
WHERE name IS NOT NULL
GROUP BY ALL
