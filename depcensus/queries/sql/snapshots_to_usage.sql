WITH changes AS (
  SELECT DISTINCT package, dependency, commit_time, e.commit_id, event, version
  FROM dependency_events e JOIN repo_package_names USING (repo)
), edges AS (
  SELECT translate(lower(package), ' -', '') AS src_key,
    translate(lower(dependency), ' -', '') AS dst_key,
    commit_time AS valid_from,
    lead(commit_time) OVER (PARTITION BY package, dependency
      ORDER BY commit_time, commit_id, event, version NULLS FIRST) AS valid_to
  FROM changes
  QUALIFY event <> 'removed'
), counts AS (
  SELECT dst_key, usage_date, count(*) AS edge_count, count(DISTINCT src_key) AS user_count
  FROM edges JOIN report_days ON valid_from <= midnight AND (valid_to IS NULL OR midnight < valid_to)
  GROUP BY ALL
), vertices AS (
  SELECT translate(lower(name), ' -', '') AS dst_key, min(name) AS package_id
  FROM (SELECT package AS name FROM repo_package_names UNION SELECT dependency FROM changes)
  GROUP BY ALL
)
SELECT package_id, usage_date,
  coalesce(edge_count, 0)::INT AS usage_count, coalesce(user_count, 0)::INT AS dependents
FROM vertices JOIN report_days ON package_id <> 'null' LEFT JOIN counts USING (dst_key, usage_date)
