SELECT package_id, usage_date + 1 AS first_day, lead(usage_date) OVER series - 1 AS last_day,
  (last_day - usage_date)::INT AS missing_days,
  usage_count AS count_before, lead(usage_count) OVER series AS count_after
FROM stored_usage
WHERE usage_count IS NOT NULL
WINDOW series AS (PARTITION BY package_id ORDER BY usage_date)
QUALIFY missing_days > 0
