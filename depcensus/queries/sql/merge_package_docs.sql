WITH entries AS (
  SELECT package, dependency, unnest(list_append(usage, NULL)) AS item
  FROM dependency_entries
  WHERE dependency IS NOT NULL
), pooled AS (
  SELECT package, dependency,
    coalesce(list(item ORDER BY item.commit NULLS FIRST, item.time NULLS FIRST,
      item.event NULLS FIRST, item.version NULLS FIRST) FILTER (item IS NOT NULL), []) AS usage
  FROM entries
  GROUP BY ALL
), nested AS (
  SELECT package AS name, list({'name': dependency, 'usage': usage} ORDER BY dependency) AS merged
  FROM pooled
  GROUP BY package
)
SELECT name, source, coalesce(merged, []) AS dependencies
FROM (SELECT name, min(source) AS source FROM package_docs GROUP BY name) LEFT JOIN nested USING (name)
WHERE name IS NOT NULL
