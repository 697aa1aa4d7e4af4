WITH names AS (
  SELECT repo, file_name, dependency,
    bool_or(section = 'dependencies') AS at_runtime,
    bool_or(section = 'devDependencies') AS in_development,
    count(DISTINCT [version]) AS versions
  FROM declared_dependencies
  GROUP BY ALL
)
SELECT repo, file_name,
  (count(*) FILTER (at_runtime))::INT AS runtime_count,
  (count(*) FILTER (in_development))::INT AS dev_count,
  (count(*) FILTER (at_runtime AND in_development))::INT AS shared_count,
  (count(*) FILTER (versions > 1))::INT AS conflict_count,
  count(dependency)::INT AS distinct_count
FROM validate_snapshots LEFT JOIN names USING (repo, file_name)
WHERE status = 'ok'
GROUP BY ALL
