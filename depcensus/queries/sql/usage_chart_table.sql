WITH leaders AS (
  SELECT list(package_id ORDER BY usage_count DESC, package_id)[:5] AS package_ids
  FROM stored_usage
  WHERE usage_date = (SELECT max(usage_date) FROM stored_usage) AND usage_count IS NOT NULL
)
SELECT usage_date, usage_date::VARCHAR AS date_text, package_ids,
  max(usage_count) FILTER (package_id = package_ids[1]) AS usage_1,
  max(usage_count) FILTER (package_id = package_ids[2]) AS usage_2,
  max(usage_count) FILTER (package_id = package_ids[3]) AS usage_3,
  max(usage_count) FILTER (package_id = package_ids[4]) AS usage_4,
  max(usage_count) FILTER (package_id = package_ids[5]) AS usage_5
FROM stored_usage JOIN leaders ON list_contains(package_ids, package_id)
GROUP BY usage_date, package_ids
