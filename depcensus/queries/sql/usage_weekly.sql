WITH weeks AS (
  SELECT package_id, date_trunc('week', usage_date)::DATE AS week_start, count(*)::INT AS day_count,
    min(usage_count) AS min_count, max(usage_count) AS max_count, avg(usage_count) AS mean_count,
    arg_max(usage_count, usage_date) AS closing_count
  FROM stored_usage
  WHERE usage_count IS NOT NULL
  GROUP BY ALL
)
SELECT weeks.*, weeks.closing_count::BIGINT - earlier.closing_count AS weekly_change
FROM weeks
LEFT JOIN weeks earlier
  ON earlier.package_id = weeks.package_id AND earlier.week_start = weeks.week_start - 7
