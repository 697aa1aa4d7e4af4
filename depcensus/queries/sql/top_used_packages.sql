WITH placed AS (
  SELECT usage_date,
    (row_number() OVER (PARTITION BY usage_date ORDER BY usage_count DESC, package_id))::INT AS place,
    package_id, usage_count,
    usage_count / sum(usage_count) OVER (PARTITION BY usage_date) AS share
  FROM stored_usage
  WHERE usage_count > 0
)
SELECT today.*, earlier.place AS previous_place
FROM placed today
LEFT JOIN placed earlier
  ON earlier.package_id = today.package_id AND earlier.usage_date = today.usage_date - 1
WHERE today.place <= 20
