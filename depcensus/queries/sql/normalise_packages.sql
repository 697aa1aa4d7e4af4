WITH entries AS (
  SELECT package, dependency,
    list({'version': version, 'event': event, 'time': commit_time::VARCHAR, 'commit': e.commit_id}
      ORDER BY commit_time, e.commit_id, event, version NULLS FIRST) AS usage
  FROM dependency_events e JOIN repo_package_names USING (repo)
  GROUP BY ALL
), nested AS (
  SELECT package, list({'name': dependency, 'usage': usage} ORDER BY dependency) AS dependencies
  FROM entries GROUP BY package
)
SELECT package AS name, source, coalesce(dependencies, []) AS dependencies
FROM repo_package_names LEFT JOIN nested USING (package)
QUALIFY row_number() OVER (PARTITION BY package ORDER BY named_at, commit_id, repo) = 1
