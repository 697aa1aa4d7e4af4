SELECT translate(lower(dependency), ' -', '') AS library,
  count(DISTINCT repo) FILTER (section = 'dependencies') AS runtime_repos,
  count(DISTINCT repo) - runtime_repos AS dev_only_repos,
  count(DISTINCT split_part(repo, '/', 1)) AS owner_count,
  runtime_repos / count(DISTINCT repo) AS runtime_share
FROM dependencies_as_of
WHERE as_of = DATE '2016-06-30'
GROUP BY library
